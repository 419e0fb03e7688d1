WITH /*BILLS*/,
t AS (SELECT movie_id, year, min(name) OVER (PARTITION BY replace(strip_accents(lower(name)), 'ß', 'ss'), year) AS name FROM movies),
lost AS (SELECT movie_id, min(CAST(date_returned AS DATE)) AS lost FROM bills WHERE lower(status) = 'lost' GROUP BY 1),
d AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2022-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
-- Every copy on every day, with the charge of its latest rate.
c AS (SELECT t.movie_id, t.name, t.year, day, arg_max(daily_charge, (rate_date, rental_rate_id)) AS daily_charge
      FROM t JOIN rental_rates rr USING (movie_id) JOIN d ON CAST(rate_date AS DATE) <= day LEFT JOIN lost USING (movie_id)
      WHERE lost IS NULL OR day <= lost GROUP BY ALL),
a AS (SELECT rental_id, sum(amount) AS amount FROM bills GROUP BY 1),
r AS (SELECT movie_id, CAST(date_issued AS DATE) AS day, count(*) AS rentals, sum(amount) AS amount
      FROM r_once JOIN rental_rates USING (rental_rate_id) LEFT JOIN a USING (rental_id) GROUP BY ALL)
SELECT name, year, daily_charge, count(*) AS copy_days, CAST(coalesce(sum(rentals), 0) AS BIGINT) AS rentals,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS revenue
FROM c LEFT JOIN r USING (movie_id, day) GROUP BY 1, 2, 3
