WITH r AS (
  SELECT t.seq, lower(trim(t.kind)) AS kind, rr.movie_id
  FROM (SELECT DISTINCT * FROM till_events WHERE lower(trim(kind)) IN ('returned', 'lost')) t
  JOIN (SELECT DISTINCT rental_id, rental_rate_id FROM rentals) x ON x.rental_id = t.rental_id
  JOIN rental_rates rr ON rr.rental_rate_id = x.rental_rate_id),
last AS (SELECT movie_id, arg_max(kind, seq) AS kind FROM r GROUP BY 1)
SELECT m.movie_id, CASE last.kind WHEN 'returned' THEN 'in stock' WHEN 'lost' THEN 'lost' ELSE m.status END AS status
FROM movies m LEFT JOIN last ON last.movie_id = m.movie_id
