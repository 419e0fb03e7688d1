WITH /*BILLS*/,
used AS (SELECT coupon_id, count(*) AS uses, sum(undiscounted - amount) AS discount FROM bills
         WHERE coupon_id IS NOT NULL GROUP BY coupon_id)
SELECT c.coupon_id, c.customer_id, c.percent, coalesce(u.uses, 0) AS uses,
       CAST(coalesce(u.discount, 0) AS DECIMAL(20,2)) AS discount
FROM coupons c LEFT JOIN used u ON u.coupon_id = c.coupon_id
