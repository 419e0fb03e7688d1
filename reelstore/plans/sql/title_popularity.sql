WITH t AS (SELECT movie_id, year, min(name) OVER (PARTITION BY replace(strip_accents(lower(name)), 'ß', 'ss'), year) AS title FROM movies),
c AS (
  SELECT t.title AS name, t.year, date_trunc('month', r.date_issued)::DATE AS month, count(*) AS rentals,
         count(DISTINCT r.customer_id) AS renters
  FROM (SELECT DISTINCT * FROM rentals) r JOIN rental_rates rr ON rr.rental_rate_id = r.rental_rate_id
  JOIN t ON t.movie_id = rr.movie_id GROUP BY 1, 2, 3)
SELECT *, CAST(dense_rank() OVER (PARTITION BY month ORDER BY rentals DESC) AS INTEGER) AS rank FROM c
