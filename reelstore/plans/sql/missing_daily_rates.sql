SELECT m.movie_id, m.name, m.status FROM movies m
WHERE lower(m.status) IN ('in stock', 'rented')
  AND NOT EXISTS (SELECT 1 FROM rental_rates rr WHERE rr.movie_id = m.movie_id AND CAST(rr.rate_date AS DATE) = DATE '2023-01-01')
