SELECT s.seq, min(r.customer_id) AS customer_id, min(r.customer_id) IS NULL AS is_new
FROM signups s LEFT JOIN renters r ON trim(r.phone_number) = trim(s.phone_number)
GROUP BY s.seq
