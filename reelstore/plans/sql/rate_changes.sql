WITH o AS (
  SELECT *, lag(daily_charge) OVER (PARTITION BY movie_id ORDER BY rate_date, rental_rate_id) AS old_charge
  FROM rental_rates WHERE rate_date IS NOT NULL)
SELECT movie_id, rental_rate_id, rate_date, old_charge, daily_charge AS new_charge FROM o
WHERE old_charge IS NOT NULL AND old_charge <> daily_charge
