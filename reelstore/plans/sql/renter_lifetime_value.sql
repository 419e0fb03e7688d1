WITH /*BILLS*/,
first AS (SELECT customer_id, min(date_issued) AS first_issued FROM r_once GROUP BY 1),
early AS (SELECT b.customer_id, sum(b.amount) AS spend FROM bills b JOIN first f USING (customer_id)
          WHERE b.rental_known AND b.date_issued < f.first_issued + INTERVAL 90 DAY GROUP BY 1)
SELECT date_trunc('month', f.first_issued)::DATE AS cohort_month, count(*) AS customers,
       CAST(sum(e.spend) AS DECIMAL(20,2)) AS spend, sum(coalesce(e.spend, 0)) / count(*) AS mean_spend
FROM first f LEFT JOIN early e USING (customer_id) GROUP BY 1
