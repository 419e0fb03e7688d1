WITH j AS (
  SELECT s.*,
         CASE WHEN s.phone_number IS NULL THEN 'missing_phone'
              WHEN length(s.phone_number) > 12 THEN 'phone_too_long'
              WHEN length(s.name) > 55 THEN 'name_too_long'
              WHEN s.phone_number IN (SELECT phone_number FROM renters WHERE phone_number IS NOT NULL) THEN 'phone_taken' END AS static_reason
  FROM signups s),
f AS (SELECT phone_number, min(seq) AS first_seq FROM j WHERE static_reason IS NULL GROUP BY 1),
v AS (SELECT j.*, coalesce(static_reason, CASE WHEN j.seq <> f.first_seq THEN 'phone_taken' END) AS reason
      FROM j LEFT JOIN f ON f.phone_number = j.phone_number),
ids AS (SELECT seq, (SELECT max(customer_id) FROM renters) + row_number() OVER (ORDER BY seq) AS customer_id FROM v WHERE reason IS NULL),
items AS (SELECT v.seq, trim(e.email) AS email FROM v, unnest(v.emails) AS e(email)
          WHERE v.reason IS NULL AND e.email IS NOT NULL AND length(trim(e.email)) <= 255),
n AS (SELECT seq, count(DISTINCT lower(email)) AS emails_added FROM items GROUP BY 1)
SELECT v.seq, v.reason IS NULL AS accepted, v.reason, ids.customer_id,
       CAST(CASE WHEN v.reason IS NULL THEN coalesce(n.emails_added, 0) ELSE 0 END AS INTEGER) AS emails_added
FROM v LEFT JOIN ids ON ids.seq = v.seq LEFT JOIN n ON n.seq = v.seq
