WITH t AS (SELECT DISTINCT * FROM till_events WHERE lower(trim(kind)) IN ('returned', 'lost')),
r AS (SELECT DISTINCT * FROM rentals),
j AS (
  SELECT t.seq, t.rental_id, lower(trim(t.kind)) AS status, t.scanned_at, r.date_issued, rr.daily_charge, c.percent,
         CASE WHEN t.scanned_at IS NULL THEN 'no_time'
              WHEN r.rental_id IS NULL THEN 'unknown_rental'
              WHEN t.coupon_id IS NOT NULL AND c.coupon_id IS NULL THEN 'unknown_coupon'
              WHEN EXISTS (SELECT 1 FROM payments p WHERE p.rental_id = t.rental_id) THEN 'already_paid' END AS static_reason
  FROM t LEFT JOIN r ON r.rental_id = t.rental_id LEFT JOIN rental_rates rr ON rr.rental_rate_id = r.rental_rate_id
  LEFT JOIN coupons c ON c.coupon_id = t.coupon_id),
f AS (SELECT rental_id, min(seq) AS first_seq FROM j WHERE static_reason IS NULL GROUP BY 1),
v AS (SELECT j.*, coalesce(static_reason, CASE WHEN j.seq <> f.first_seq THEN 'already_paid' END) AS reason
      FROM j LEFT JOIN f ON f.rental_id = j.rental_id)
SELECT seq, rental_id, status, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN
         CASE WHEN status = 'lost' THEN CAST(daily_charge * 4 AS DECIMAL(10,2))
              ELSE CAST(round(date_diff('day', CAST(date_issued AS DATE), CAST(scanned_at AS DATE)) * daily_charge
                              * (100 - coalesce(percent, 0)) * 0.01, 2) AS DECIMAL(10,2)) END END AS amount
FROM v
