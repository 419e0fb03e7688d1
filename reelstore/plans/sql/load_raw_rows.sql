WITH phones AS (
  SELECT customer_id, CASE WHEN ltrim(phone_number, '0') = '' THEN '0' ELSE ltrim(phone_number, '0') END AS phone
  FROM (SELECT DISTINCT * FROM renters) WHERE regexp_full_match(phone_number, '[0-9]+')),
judged AS (
  SELECT *, CASE WHEN length(phone) > 12 THEN 'too_long'
                 WHEN EXISTS (SELECT 1 FROM phones o WHERE o.phone = p.phone AND o.customer_id < p.customer_id) THEN 'taken'
            END AS reason
  FROM phones p),
shifts AS (
  SELECT timesheet_id, CASE ltrim(shift, '0') WHEN '1' THEN '1' WHEN '2' THEN '2' END AS label
  FROM (SELECT DISTINCT * FROM timesheets) WHERE regexp_full_match(shift, '[0-9]+'))
SELECT 'renters' AS table_name, customer_id AS row_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN phone END AS value FROM judged
UNION ALL
SELECT 'movies', movie_id, true, NULL, 'in stock' FROM (SELECT DISTINCT * FROM movies)
UNION ALL
SELECT 'timesheets', timesheet_id, label IS NOT NULL, CASE WHEN label IS NULL THEN 'no_label' END, label FROM shifts
