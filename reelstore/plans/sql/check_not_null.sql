WITH c AS (
  SELECT 'renters' AS t, 'customer_id' AS c, count(*) FILTER (WHERE customer_id IS NULL) AS n FROM renters
  UNION ALL SELECT 'renters', 'phone_number', count(*) FILTER (WHERE phone_number IS NULL) FROM renters
  UNION ALL SELECT 'renter_emails', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM renter_emails
  UNION ALL SELECT 'renter_emails', 'email', count(*) FILTER (WHERE email IS NULL) FROM renter_emails
  UNION ALL SELECT 'coupons', 'coupon_id', count(*) FILTER (WHERE coupon_id IS NULL) FROM coupons
  UNION ALL SELECT 'coupons', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM coupons
  UNION ALL SELECT 'coupons', 'percent', count(*) FILTER (WHERE percent IS NULL) FROM coupons
  UNION ALL SELECT 'movies', 'movie_id', count(*) FILTER (WHERE movie_id IS NULL) FROM movies
  UNION ALL SELECT 'movies', 'name', count(*) FILTER (WHERE name IS NULL) FROM movies
  UNION ALL SELECT 'movies', 'year', count(*) FILTER (WHERE year IS NULL) FROM movies
  UNION ALL SELECT 'movies', 'status', count(*) FILTER (WHERE status IS NULL) FROM movies
  UNION ALL SELECT 'rental_rates', 'rental_rate_id', count(*) FILTER (WHERE rental_rate_id IS NULL) FROM rental_rates
  UNION ALL SELECT 'rental_rates', 'movie_id', count(*) FILTER (WHERE movie_id IS NULL) FROM rental_rates
  UNION ALL SELECT 'rental_rates', 'daily_charge', count(*) FILTER (WHERE daily_charge IS NULL) FROM rental_rates
  UNION ALL SELECT 'staff', 'employee_id', count(*) FILTER (WHERE employee_id IS NULL) FROM staff
  UNION ALL SELECT 'staff', 'name', count(*) FILTER (WHERE name IS NULL) FROM staff
  UNION ALL SELECT 'staff', 'role', count(*) FILTER (WHERE role IS NULL) FROM staff
  UNION ALL SELECT 'staff', 'password', count(*) FILTER (WHERE password IS NULL) FROM staff
  UNION ALL SELECT 'timesheets', 'timesheet_id', count(*) FILTER (WHERE timesheet_id IS NULL) FROM timesheets
  UNION ALL SELECT 'timesheets', 'employee_id', count(*) FILTER (WHERE employee_id IS NULL) FROM timesheets
  UNION ALL SELECT 'timesheets', 'work_date', count(*) FILTER (WHERE work_date IS NULL) FROM timesheets
  UNION ALL SELECT 'timesheets', 'shift', count(*) FILTER (WHERE shift IS NULL) FROM timesheets
  UNION ALL SELECT 'rentals', 'rental_id', count(*) FILTER (WHERE rental_id IS NULL) FROM rentals
  UNION ALL SELECT 'rentals', 'rental_rate_id', count(*) FILTER (WHERE rental_rate_id IS NULL) FROM rentals
  UNION ALL SELECT 'rentals', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM rentals
  UNION ALL SELECT 'rentals', 'employee_id', count(*) FILTER (WHERE employee_id IS NULL) FROM rentals
  UNION ALL SELECT 'rentals', 'date_issued', count(*) FILTER (WHERE date_issued IS NULL) FROM rentals
  UNION ALL SELECT 'payments', 'rental_id', count(*) FILTER (WHERE rental_id IS NULL) FROM payments
  UNION ALL SELECT 'payments', 'employee_id', count(*) FILTER (WHERE employee_id IS NULL) FROM payments
  UNION ALL SELECT 'payments', 'date_returned', count(*) FILTER (WHERE date_returned IS NULL) FROM payments
  UNION ALL SELECT 'payments', 'status', count(*) FILTER (WHERE status IS NULL) FROM payments
  UNION ALL SELECT 'signups', 'phone_number', count(*) FILTER (WHERE phone_number IS NULL) FROM signups
  UNION ALL SELECT 'till_events', 'scanned_at', count(*) FILTER (WHERE scanned_at IS NULL) FROM till_events
  UNION ALL SELECT 'till_events', 'rental_rate_id', count(*) FILTER (WHERE lower(trim(kind)) = 'checkout' AND rental_rate_id IS NULL) FROM till_events
  UNION ALL SELECT 'till_events', 'customer_id', count(*) FILTER (WHERE lower(trim(kind)) = 'checkout' AND customer_id IS NULL) FROM till_events)
SELECT t AS table_name, c AS column_name, n AS null_rows FROM c WHERE n > 0
