SELECT 'rentals' AS table_name, rental_id, employee_id, CAST(date_issued AS DATE) AS day FROM (SELECT DISTINCT * FROM rentals) r
WHERE NOT EXISTS (SELECT 1 FROM timesheets t WHERE t.employee_id = r.employee_id AND t.work_date = CAST(r.date_issued AS DATE))
UNION ALL
SELECT 'payments', rental_id, employee_id, CAST(date_returned AS DATE) FROM (SELECT DISTINCT * FROM payments) p
WHERE NOT EXISTS (SELECT 1 FROM timesheets t WHERE t.employee_id = p.employee_id AND t.work_date = CAST(p.date_returned AS DATE))
