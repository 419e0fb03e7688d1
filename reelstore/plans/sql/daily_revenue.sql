WITH /*BILLS*/
SELECT CAST(date_returned AS DATE) AS day, count(*) AS payments,
       count(*) FILTER (WHERE lower(status) = 'lost') AS lost, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
FROM bills GROUP BY 1
