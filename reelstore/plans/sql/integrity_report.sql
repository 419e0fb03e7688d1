WITH v AS (
  SELECT table_name, rule FROM (SELECT 'renters' AS table_name, 'primary_key' AS rule, customer_id FROM renters GROUP BY customer_id HAVING count(*) > 1)
  UNION ALL SELECT 'renter_emails', 'primary_key' FROM renter_emails GROUP BY customer_id, lower(email) HAVING count(*) > 1
  UNION ALL SELECT 'coupons', 'primary_key' FROM coupons GROUP BY coupon_id HAVING count(*) > 1
  UNION ALL SELECT 'movies', 'primary_key' FROM movies GROUP BY movie_id HAVING count(*) > 1
  UNION ALL SELECT 'rental_rates', 'primary_key' FROM rental_rates GROUP BY rental_rate_id HAVING count(*) > 1
  UNION ALL SELECT 'staff', 'primary_key' FROM staff GROUP BY employee_id HAVING count(*) > 1
  UNION ALL SELECT 'timesheets', 'primary_key' FROM timesheets GROUP BY timesheet_id HAVING count(*) > 1
  UNION ALL SELECT 'rentals', 'primary_key' FROM rentals GROUP BY rental_id HAVING count(*) > 1
  UNION ALL SELECT 'payments', 'primary_key' FROM payments GROUP BY rental_id HAVING count(*) > 1
  UNION ALL SELECT 'renters', 'unique_phone' FROM renters a WHERE EXISTS (SELECT 1 FROM renters b WHERE a.phone_number = b.phone_number AND a.customer_id <> b.customer_id)
  UNION ALL SELECT 'staff', 'unique_password' FROM staff a WHERE EXISTS (SELECT 1 FROM staff b WHERE a.password = b.password AND a.employee_id <> b.employee_id)
  UNION ALL SELECT 'coupons', 'percent_range' FROM coupons WHERE NOT (percent > 0 AND percent < 100)
  UNION ALL SELECT 'rental_rates', 'charge_positive' FROM rental_rates WHERE NOT (daily_charge > 0)
  UNION ALL SELECT 'movies', 'status_label' FROM (SELECT DISTINCT * FROM movies) WHERE lower(status) NOT IN ('in stock', 'rented', 'lost')
  UNION ALL SELECT 'staff', 'role_label' FROM (SELECT DISTINCT * FROM staff) WHERE lower(role) NOT IN ('manager', 'employee')
  UNION ALL SELECT 'timesheets', 'shift_label' FROM (SELECT DISTINCT * FROM timesheets) WHERE lower(shift) NOT IN ('1', '2')
  UNION ALL SELECT 'payments', 'payment_status_label' FROM (SELECT DISTINCT * FROM payments) WHERE lower(status) NOT IN ('returned', 'lost')
  UNION ALL SELECT 'renters', 'name_length' FROM renters WHERE length(name) > 55
  UNION ALL SELECT 'renters', 'phone_length' FROM renters WHERE length(phone_number) > 12
  UNION ALL SELECT 'movies', 'title_length' FROM movies WHERE length(name) > 45
  UNION ALL SELECT 'renter_emails', 'email_length' FROM (SELECT DISTINCT customer_id, email FROM renter_emails WHERE length(email) > 255)
  UNION ALL SELECT 'staff', 'name_length' FROM staff WHERE length(name) > 255
  UNION ALL SELECT 'staff', 'password_length' FROM staff WHERE length(password) > 255
  UNION ALL SELECT 'movies', 'year_range' FROM movies WHERE NOT (year = 0 OR year BETWEEN 1901 AND 2155)
  UNION ALL SELECT 'renter_emails', 'fk_customer_id' FROM (SELECT DISTINCT * FROM renter_emails) WHERE customer_id NOT IN (SELECT customer_id FROM renters)
  UNION ALL SELECT 'coupons', 'fk_customer_id' FROM (SELECT DISTINCT * FROM coupons) WHERE customer_id NOT IN (SELECT customer_id FROM renters)
  UNION ALL SELECT 'rentals', 'fk_customer_id' FROM (SELECT DISTINCT * FROM rentals) WHERE customer_id NOT IN (SELECT customer_id FROM renters)
  UNION ALL SELECT 'rental_rates', 'fk_movie_id' FROM (SELECT DISTINCT * FROM rental_rates) WHERE movie_id NOT IN (SELECT movie_id FROM movies)
  UNION ALL SELECT 'timesheets', 'fk_employee_id' FROM (SELECT DISTINCT * FROM timesheets) WHERE employee_id NOT IN (SELECT employee_id FROM staff)
  UNION ALL SELECT 'rentals', 'fk_employee_id' FROM (SELECT DISTINCT * FROM rentals) WHERE employee_id NOT IN (SELECT employee_id FROM staff)
  UNION ALL SELECT 'payments', 'fk_rental_id' FROM (SELECT DISTINCT * FROM payments) WHERE rental_id NOT IN (SELECT rental_id FROM rentals)
  UNION ALL SELECT 'payments', 'fk_coupon_id' FROM (SELECT DISTINCT * FROM payments) WHERE coupon_id IS NOT NULL AND coupon_id NOT IN (SELECT coupon_id FROM coupons))
SELECT table_name, rule, count(*) AS violations FROM v GROUP BY 1, 2
