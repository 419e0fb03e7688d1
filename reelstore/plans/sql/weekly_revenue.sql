WITH /*BILLS*/
SELECT CAST(date_returned AS DATE) - CAST(dayofweek(date_returned) AS INTEGER) AS week_start,
       count(*) AS payments, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
FROM bills GROUP BY 1
