SELECT 'coupons' AS table_name, 'percent_range' AS rule, CAST(coupon_id AS VARCHAR) AS row_key FROM coupons WHERE NOT (percent > 0 AND percent < 100)
UNION ALL
SELECT 'rental_rates', 'charge_positive', CAST(rental_rate_id AS VARCHAR) FROM rental_rates WHERE NOT (daily_charge > 0)
