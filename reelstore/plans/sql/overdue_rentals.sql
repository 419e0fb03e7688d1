SELECT r.rental_id, r.customer_id, rr.movie_id,
       CAST(floor(date_diff('second', r.date_issued, TIMESTAMP '2023-01-01 00:00:00') / 86400) AS INTEGER) AS days_out
FROM (SELECT DISTINCT * FROM rentals) r
LEFT JOIN rental_rates rr ON rr.rental_rate_id = r.rental_rate_id
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.rental_id = r.rental_id)
  AND r.date_issued <= TIMESTAMP '2023-01-01 00:00:00' - INTERVAL 7 DAY
