WITH r AS (SELECT DISTINCT * FROM rentals),
cohort AS (SELECT customer_id, date_trunc('month', min(date_issued))::DATE AS cohort_month FROM r GROUP BY 1),
active AS (SELECT DISTINCT customer_id, date_trunc('month', date_issued)::DATE AS active_month FROM r),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY 1)
SELECT c.cohort_month, a.active_month, count(*) AS customers, s.cohort_size
FROM active a JOIN cohort c USING (customer_id) JOIN sizes s USING (cohort_month)
GROUP BY c.cohort_month, a.active_month, s.cohort_size
