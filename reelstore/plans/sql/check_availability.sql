WITH req AS (
  SELECT t.seq, rr.movie_id, m.movie_id AS copy_id, m.status
  FROM (SELECT DISTINCT * FROM till_events WHERE lower(trim(kind)) = 'checkout') t
  LEFT JOIN rental_rates rr ON rr.rental_rate_id = t.rental_rate_id
  LEFT JOIN movies m ON m.movie_id = rr.movie_id),
f AS (SELECT copy_id, min(seq) AS first_seq FROM req WHERE copy_id IS NOT NULL GROUP BY 1)
SELECT req.seq, req.movie_id,
       req.copy_id IS NULL OR (NOT coalesce(lower(req.status) IN ('rented', 'lost'), false) AND req.seq = f.first_seq) AS available
FROM req LEFT JOIN f ON f.copy_id = req.copy_id
