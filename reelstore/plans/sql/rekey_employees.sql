SELECT 'staff' AS table_name, count(*) AS rows, count(*) AS rows_changed FROM staff
UNION ALL SELECT 'timesheets', count(*), count(*) FILTER (WHERE employee_id IN (SELECT employee_id FROM staff)) FROM timesheets
UNION ALL SELECT 'rentals', count(*), count(*) FILTER (WHERE employee_id IN (SELECT employee_id FROM staff)) FROM rentals
UNION ALL SELECT 'payments', count(*), 0 FROM payments
