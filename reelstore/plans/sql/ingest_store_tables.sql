WITH b AS (
  SELECT 'renters' AS table_name, (customer_id IS NULL OR phone_number IS NULL OR coalesce(length(name) > 55, false) OR length(phone_number) > 12) AS bad FROM renters
  UNION ALL SELECT 'renter_emails', (customer_id IS NULL OR email IS NULL OR length(email) > 255) FROM renter_emails
  UNION ALL SELECT 'coupons', (coupon_id IS NULL OR customer_id IS NULL OR percent IS NULL OR NOT (percent BETWEEN 1 AND 99)) FROM coupons
  UNION ALL SELECT 'movies', (movie_id IS NULL OR name IS NULL OR year IS NULL OR status IS NULL OR length(name) > 45
                              OR NOT (year = 0 OR year BETWEEN 1901 AND 2155) OR lower(status) NOT IN ('in stock', 'rented', 'lost')) FROM movies
  UNION ALL SELECT 'rental_rates', (rental_rate_id IS NULL OR movie_id IS NULL OR daily_charge IS NULL OR NOT daily_charge > 0) FROM rental_rates
  UNION ALL SELECT 'staff', (employee_id IS NULL OR name IS NULL OR role IS NULL OR password IS NULL OR length(name) > 255
                             OR length(password) > 255 OR lower(role) NOT IN ('manager', 'employee')) FROM staff
  UNION ALL SELECT 'timesheets', (timesheet_id IS NULL OR employee_id IS NULL OR work_date IS NULL OR shift IS NULL OR lower(shift) NOT IN ('1', '2')) FROM timesheets
  UNION ALL SELECT 'rentals', (rental_id IS NULL OR rental_rate_id IS NULL OR customer_id IS NULL OR employee_id IS NULL OR date_issued IS NULL) FROM rentals
  UNION ALL SELECT 'payments', (rental_id IS NULL OR employee_id IS NULL OR date_returned IS NULL OR status IS NULL
                                OR lower(status) NOT IN ('returned', 'lost')) FROM payments)
SELECT table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT bad) AS rows_kept, count(*) FILTER (WHERE bad) AS rows_quarantined
FROM b GROUP BY 1
