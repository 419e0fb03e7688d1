WITH /*BILLS*/,
b AS (SELECT employee_id, CAST(date_returned AS DATE) AS day, count(*) AS bills, sum(amount) AS billed
      FROM bills GROUP BY 1, 2),
t AS (SELECT employee_id, CAST(opened_at AS DATE) AS day, sum(amount) AS recorded
      FROM (SELECT DISTINCT * FROM till_takings) GROUP BY 1, 2)
SELECT coalesce(b.employee_id, t.employee_id) AS employee_id, coalesce(b.day, t.day) AS day,
       coalesce(bills, 0) AS bills, CAST(coalesce(billed, 0) AS DECIMAL(20,2)) AS billed,
       CAST(coalesce(recorded, 0) AS DECIMAL(20,2)) AS recorded,
       CAST(coalesce(billed, 0) - coalesce(recorded, 0) AS DECIMAL(20,2)) AS shortfall
FROM b FULL JOIN t ON b.employee_id IS NOT DISTINCT FROM t.employee_id AND b.day IS NOT DISTINCT FROM t.day
