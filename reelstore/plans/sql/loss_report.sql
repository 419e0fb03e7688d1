WITH /*BILLS*/
SELECT date_trunc('month', date_returned)::DATE AS month, count(*) AS losses, count(DISTINCT movie_id) AS copies,
       CAST(sum(amount) AS DECIMAL(20,2)) AS fees
FROM bills WHERE lower(status) = 'lost' GROUP BY 1
