WITH x AS (
  SELECT r.date_issued, date_diff('day', CAST(r.date_issued AS DATE), CAST(p.date_returned AS DATE)) AS d
  FROM (SELECT DISTINCT * FROM payments) p JOIN (SELECT DISTINCT * FROM rentals) r ON r.rental_id = p.rental_id
  WHERE lower(p.status) = 'returned')
SELECT date_trunc('month', date_issued)::DATE AS month, count(*) AS returns, avg(d) AS mean_days,
       CAST(max(d) AS INTEGER) AS max_days, count(*) FILTER (WHERE d = 0) AS same_day,
       count(*) FILTER (WHERE d < 0) AS negative
FROM x GROUP BY 1
