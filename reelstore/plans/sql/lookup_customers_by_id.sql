SELECT e.seq, e.customer_id, r.customer_id IS NOT NULL AS is_known, r.name, r.phone_number
FROM (SELECT DISTINCT * FROM till_events) e LEFT JOIN renters r ON r.customer_id = e.customer_id
WHERE lower(trim(e.kind)) = 'checkout'
