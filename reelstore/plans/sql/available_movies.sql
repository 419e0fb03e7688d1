SELECT m.movie_id, m.name, m.year, m.status, rr.daily_charge, rr.rental_rate_id
FROM rental_rates rr JOIN movies m ON m.movie_id = rr.movie_id
WHERE CAST(rr.rate_date AS DATE) = DATE '2023-01-01' AND lower(m.status) = 'in stock'
