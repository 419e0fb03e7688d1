SELECT 'renter_emails' AS table_name, 'fk_customer_id' AS rule, CAST(customer_id AS VARCHAR) || '|' || email AS row_key, customer_id AS missing
  FROM (SELECT DISTINCT * FROM renter_emails) c WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM renters WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'coupons', 'fk_customer_id', CAST(coupon_id AS VARCHAR), customer_id
  FROM (SELECT DISTINCT * FROM coupons) c WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM renters WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'rentals', 'fk_customer_id', CAST(rental_id AS VARCHAR), customer_id
  FROM (SELECT DISTINCT * FROM rentals) c WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM renters WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'rental_rates', 'fk_movie_id', CAST(rental_rate_id AS VARCHAR), movie_id
  FROM (SELECT DISTINCT * FROM rental_rates) c WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL)
UNION ALL SELECT 'timesheets', 'fk_employee_id', CAST(timesheet_id AS VARCHAR), employee_id
  FROM (SELECT DISTINCT * FROM timesheets) c WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM staff WHERE employee_id IS NOT NULL)
UNION ALL SELECT 'rentals', 'fk_employee_id', CAST(rental_id AS VARCHAR), employee_id
  FROM (SELECT DISTINCT * FROM rentals) c WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM staff WHERE employee_id IS NOT NULL)
UNION ALL SELECT 'payments', 'fk_rental_id', CAST(rental_id AS VARCHAR), rental_id
  FROM (SELECT DISTINCT * FROM payments) c WHERE rental_id IS NOT NULL AND rental_id NOT IN (SELECT rental_id FROM rentals WHERE rental_id IS NOT NULL)
UNION ALL SELECT 'payments', 'fk_coupon_id', CAST(rental_id AS VARCHAR), coupon_id
  FROM (SELECT DISTINCT * FROM payments) c WHERE coupon_id IS NOT NULL AND coupon_id NOT IN (SELECT coupon_id FROM coupons WHERE coupon_id IS NOT NULL)
