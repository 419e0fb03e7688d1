SELECT c.coupon_id, c.customer_id, c.percent, EXISTS (SELECT 1 FROM renters x WHERE x.customer_id = c.customer_id) AS holder_known
FROM coupons c
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.coupon_id = c.coupon_id)
  AND NOT EXISTS (SELECT 1 FROM till_events t WHERE t.coupon_id = c.coupon_id)
