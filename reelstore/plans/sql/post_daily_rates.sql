WITH latest AS (
  SELECT movie_id, arg_max(daily_charge, (rate_date, rental_rate_id)) AS daily_charge
  FROM rental_rates WHERE rate_date < TIMESTAMP '2023-01-02' GROUP BY 1),
e AS (
  SELECT m.movie_id, l.daily_charge FROM movies m JOIN latest l ON l.movie_id = m.movie_id
  WHERE lower(m.status) <> 'lost' AND l.daily_charge > 0
    AND NOT EXISTS (SELECT 1 FROM rental_rates rr WHERE rr.movie_id = m.movie_id AND CAST(rr.rate_date AS DATE) = DATE '2023-01-02'))
SELECT (SELECT max(rental_rate_id) FROM rental_rates) + row_number() OVER (ORDER BY movie_id) AS rental_rate_id,
       movie_id, TIMESTAMP '2023-01-02 08:00:00' AS rate_date, daily_charge
FROM e
