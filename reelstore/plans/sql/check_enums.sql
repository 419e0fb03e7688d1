SELECT 'movies' AS table_name, 'status_label' AS rule, CAST(movie_id AS VARCHAR) AS row_key, status AS value FROM (SELECT DISTINCT * FROM movies) WHERE lower(status) NOT IN ('in stock', 'rented', 'lost')
UNION ALL SELECT 'staff', 'role_label', CAST(employee_id AS VARCHAR), role FROM (SELECT DISTINCT * FROM staff) WHERE lower(role) NOT IN ('manager', 'employee')
UNION ALL SELECT 'timesheets', 'shift_label', CAST(timesheet_id AS VARCHAR), shift FROM (SELECT DISTINCT * FROM timesheets) WHERE lower(shift) NOT IN ('1', '2')
UNION ALL SELECT 'payments', 'payment_status_label', CAST(rental_id AS VARCHAR), status FROM (SELECT DISTINCT * FROM payments) WHERE lower(status) NOT IN ('returned', 'lost')
