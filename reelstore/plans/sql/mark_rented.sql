WITH req AS (
  SELECT t.seq, m.movie_id AS copy_id, m.status
  FROM (SELECT DISTINCT * FROM till_events WHERE lower(trim(kind)) = 'checkout') t
  JOIN rental_rates rr ON rr.rental_rate_id = t.rental_rate_id
  JOIN movies m ON m.movie_id = rr.movie_id),
taken AS (SELECT copy_id FROM req GROUP BY copy_id, status HAVING NOT coalesce(lower(status) IN ('rented', 'lost'), false))
SELECT m.movie_id, CASE WHEN m.movie_id IN (SELECT copy_id FROM taken) THEN 'rented' ELSE m.status END AS status FROM movies m
