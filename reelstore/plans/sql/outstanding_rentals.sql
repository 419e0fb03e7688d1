WITH rows AS (
  SELECT c.name AS customer, m.name AS movie
  FROM (SELECT DISTINCT * FROM rentals) r
  JOIN rental_rates rr ON rr.rental_rate_id = r.rental_rate_id
  JOIN movies m ON m.movie_id = rr.movie_id AND lower(m.status) = 'rented'
  JOIN renters c ON c.customer_id = r.customer_id)
SELECT min(customer) AS customer, count(*) AS rental_count,
       string_agg(movie, ',' ORDER BY movie COLLATE "C") AS movies
FROM rows GROUP BY replace(strip_accents(lower(customer)), 'ß', 'ss')
