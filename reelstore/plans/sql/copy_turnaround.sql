WITH back AS (SELECT rental_id, min(date_returned) AS back FROM payments WHERE lower(status) = 'returned' GROUP BY 1),
r AS (
  SELECT r.rental_id, r.date_issued, rr.movie_id, b.back,
         lead(r.date_issued) OVER (PARTITION BY rr.movie_id ORDER BY r.date_issued, r.rental_id) AS next_issued
  FROM (SELECT DISTINCT * FROM rentals) r JOIN rental_rates rr ON rr.rental_rate_id = r.rental_rate_id
  LEFT JOIN back b ON b.rental_id = r.rental_id),
t AS (SELECT movie_id, year, min(name) OVER (PARTITION BY replace(strip_accents(lower(name)), 'ß', 'ss'), year) AS title FROM movies)
SELECT t.title AS name, t.year, date_trunc('month', r.back)::DATE AS month, count(*) AS returns,
       avg(date_diff('day', CAST(r.back AS DATE), CAST(r.next_issued AS DATE))) AS mean_wait_days,
       CAST(max(date_diff('day', CAST(r.back AS DATE), CAST(r.next_issued AS DATE))) AS INTEGER) AS max_wait_days
FROM r JOIN t ON t.movie_id = r.movie_id
WHERE r.back IS NOT NULL AND r.next_issued IS NOT NULL
GROUP BY 1, 2, 3
