SELECT 'rental_rates' AS table_name, 'two_rates_one_day' AS rule, CAST(a.rental_rate_id AS VARCHAR) AS row_key
FROM rental_rates a WHERE a.rate_date IS NOT NULL AND EXISTS (
  SELECT 1 FROM rental_rates b WHERE b.movie_id = a.movie_id AND b.rate_date IS NOT NULL
    AND CAST(b.rate_date AS DATE) = CAST(a.rate_date AS DATE) AND b.rental_rate_id <> a.rental_rate_id)
UNION ALL SELECT 'renters', 'no_email', CAST(customer_id AS VARCHAR) FROM renters c WHERE NOT EXISTS (SELECT 1 FROM renter_emails e WHERE e.customer_id = c.customer_id)
UNION ALL SELECT 'movies', 'no_rate', CAST(movie_id AS VARCHAR) FROM movies m WHERE NOT EXISTS (SELECT 1 FROM rental_rates r WHERE r.movie_id = m.movie_id)
UNION ALL SELECT 'renters', 'phone_not_12_digits', CAST(customer_id AS VARCHAR) FROM renters WHERE NOT coalesce(regexp_full_match(phone_number, '[0-9]{12}'), false)
UNION ALL SELECT 'payments', 'unknown_employee', CAST(rental_id AS VARCHAR) FROM (SELECT DISTINCT * FROM payments) p WHERE NOT EXISTS (SELECT 1 FROM staff s WHERE s.employee_id = p.employee_id)
UNION ALL SELECT 'rentals', 'unknown_rate', CAST(rental_id AS VARCHAR) FROM (SELECT DISTINCT rental_id, rental_rate_id FROM rentals) r WHERE NOT EXISTS (SELECT 1 FROM rental_rates x WHERE x.rental_rate_id = r.rental_rate_id)
