SELECT 'renters' AS table_name, 'primary_key' AS rule, CAST(customer_id AS VARCHAR) AS row_key, count(*) AS rows FROM renters GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'renter_emails', 'primary_key', CAST(customer_id AS VARCHAR) || '|' || lower(email), count(*) FROM renter_emails GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'coupons', 'primary_key', CAST(coupon_id AS VARCHAR), count(*) FROM coupons GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'movies', 'primary_key', CAST(movie_id AS VARCHAR), count(*) FROM movies GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'rental_rates', 'primary_key', CAST(rental_rate_id AS VARCHAR), count(*) FROM rental_rates GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'staff', 'primary_key', CAST(employee_id AS VARCHAR), count(*) FROM staff GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'timesheets', 'primary_key', CAST(timesheet_id AS VARCHAR), count(*) FROM timesheets GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'rentals', 'primary_key', CAST(rental_id AS VARCHAR), count(*) FROM rentals GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'payments', 'primary_key', CAST(rental_id AS VARCHAR), count(*) FROM payments GROUP BY 3 HAVING count(*) > 1
