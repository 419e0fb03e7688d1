WITH t AS (SELECT movie_id, name, year, replace(strip_accents(lower(name)), 'ß', 'ss') AS title FROM movies),
titles AS (SELECT title, year, min(name) AS name, count(*) AS copies, count(DISTINCT movie_id) AS shelf FROM t GROUP BY 1, 2),
back AS (SELECT rental_id, min(date_returned) AS back FROM payments WHERE lower(status) IS DISTINCT FROM 'lost' GROUP BY 1),
r AS (SELECT DISTINCT rentals.*, movie_id FROM rentals JOIN rental_rates USING (rental_rate_id) WHERE date_issued < TIMESTAMP '2023-01-01'),
away AS (
  SELECT movie_id, greatest(date_issued, TIMESTAMP '2022-01-01') AS gone,
         least(back, lead(date_issued) OVER (PARTITION BY movie_id ORDER BY date_issued, rental_id), TIMESTAMP '2023-01-01') AS back
  FROM r LEFT JOIN back USING (rental_id)),
moments AS (
  SELECT DISTINCT title, year, moment FROM (SELECT movie_id, gone AS moment FROM away WHERE gone < back UNION ALL SELECT movie_id, back FROM away WHERE gone < back)
  JOIN t USING (movie_id) WHERE moment < TIMESTAMP '2023-01-01'),
levels AS (
  SELECT m.title, m.year, m.moment, count(DISTINCT a.movie_id) AS n
  FROM moments m JOIN t ON t.title = m.title AND t.year IS NOT DISTINCT FROM m.year
  LEFT JOIN away a ON a.movie_id = t.movie_id AND a.gone <= m.moment AND m.moment < a.back GROUP BY ALL),
marked AS (
  SELECT l.title, l.year, moment, n = shelf AS empty,
         coalesce(lead(moment) OVER w, TIMESTAMP '2023-01-01') AS until, coalesce(lag(n = shelf) OVER w, false) AS was_empty
  FROM levels l JOIN titles s ON s.title = l.title AND s.year IS NOT DISTINCT FROM l.year
  WINDOW w AS (PARTITION BY l.title, l.year ORDER BY moment)),
periods AS (
  SELECT title, year, count(*) FILTER (WHERE NOT was_empty) AS stockouts, sum(epoch_us(until) - epoch_us(moment)) / 86400000000.0 AS days_out
  FROM marked WHERE empty GROUP BY 1, 2)
SELECT s.name, s.year, s.copies, coalesce(stockouts, 0) AS stockouts, coalesce(days_out, 0)::DOUBLE AS days_out
FROM titles s LEFT JOIN periods p ON p.title = s.title AND p.year IS NOT DISTINCT FROM s.year
