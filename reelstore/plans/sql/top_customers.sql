WITH /*BILLS*/,
spend AS (SELECT customer_id, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount FROM bills
          WHERE rental_known GROUP BY customer_id)
SELECT c.customer_id, c.name, s.total_amount
FROM renters c LEFT JOIN spend s ON s.customer_id = c.customer_id
ORDER BY s.total_amount DESC NULLS LAST, c.customer_id
