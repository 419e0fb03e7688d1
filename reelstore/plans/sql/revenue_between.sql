WITH /*BILLS*/
SELECT CAST(sum(amount) AS DECIMAL(20,2)) AS revenue FROM bills
WHERE CAST(date_returned AS DATE) BETWEEN DATE '2022-12-25' AND DATE '2022-12-31'
