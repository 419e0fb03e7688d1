WITH r AS (SELECT DISTINCT * FROM rentals),
back AS (SELECT rental_id, min(date_returned) AS back FROM payments GROUP BY 1),
per AS (
  SELECT rr.movie_id,
         epoch_us(least(coalesce(b.back, TIMESTAMP '2023-01-01'), TIMESTAMP '2023-01-01'))
           - epoch_us(greatest(r.date_issued, TIMESTAMP '2022-01-01')) AS us
  FROM r JOIN rental_rates rr ON rr.rental_rate_id = r.rental_rate_id LEFT JOIN back b ON b.rental_id = r.rental_id),
agg AS (SELECT movie_id, count(*) AS n, sum(us) AS us FROM per WHERE us > 0 GROUP BY 1)
SELECT m.movie_id, coalesce(agg.n, 0) AS rentals_2022, coalesce(agg.us, 0) / (365 * 86400.0 * 1000000) AS utilization
FROM movies m LEFT JOIN agg ON agg.movie_id = m.movie_id
