WITH c AS (
  SELECT r.customer_id FROM renters r
  WHERE NOT EXISTS (SELECT 1 FROM rentals x WHERE x.customer_id = r.customer_id AND x.date_issued >= TIMESTAMP '2022-01-01')),
v AS (
  SELECT c.customer_id,
         CASE WHEN EXISTS (SELECT 1 FROM rentals x WHERE x.customer_id = c.customer_id) THEN 'has_rental'
              WHEN EXISTS (SELECT 1 FROM coupons k JOIN payments p ON p.coupon_id = k.coupon_id WHERE k.customer_id = c.customer_id)
              THEN 'coupon_spent' END AS reason
  FROM c)
SELECT customer_id, reason IS NULL AS deleted, reason,
       CASE WHEN reason IS NULL THEN (SELECT count(*) FROM renter_emails e WHERE e.customer_id = v.customer_id) ELSE 0 END AS emails_removed,
       CASE WHEN reason IS NULL THEN (SELECT count(*) FROM coupons k WHERE k.customer_id = v.customer_id) ELSE 0 END AS coupons_removed
FROM v
