WITH a AS (SELECT CAST(received_at AS DATE) AS day, count(*) AS rows FROM till_events GROUP BY 1),
b AS (SELECT CAST(received_at AS DATE) AS day, count(*) AS distinct_events FROM (SELECT DISTINCT * FROM till_events) GROUP BY 1)
SELECT a.day, a.rows, b.distinct_events, a.rows - b.distinct_events AS repeats FROM a JOIN b USING (day)
