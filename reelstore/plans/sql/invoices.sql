WITH /*BILLS*/
SELECT customer_id, CAST(date_returned AS DATE) AS visit_date, count(*) AS items,
       count(*) FILTER (WHERE lower(status) = 'lost') AS lost_items, CAST(sum(amount) AS DECIMAL(20,2)) AS total
FROM bills WHERE rental_known GROUP BY 1, 2
