WITH p AS (SELECT DISTINCT * FROM payments WHERE coupon_id IS NOT NULL),
r AS (SELECT DISTINCT rental_id, customer_id FROM rentals)
SELECT p.coupon_id, p.rental_id, p.date_returned, 'unknown_coupon' AS rule FROM p WHERE p.coupon_id NOT IN (SELECT coupon_id FROM coupons)
UNION ALL
SELECT p.coupon_id, p.rental_id, p.date_returned, 'reused' FROM p WHERE EXISTS (
  SELECT 1 FROM p q WHERE q.coupon_id = p.coupon_id AND (q.date_returned, q.rental_id) < (p.date_returned, p.rental_id))
UNION ALL
SELECT p.coupon_id, p.rental_id, p.date_returned, 'not_holder' FROM p JOIN coupons c ON c.coupon_id = p.coupon_id
JOIN r ON r.rental_id = p.rental_id WHERE c.customer_id <> r.customer_id
