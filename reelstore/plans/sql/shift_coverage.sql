SELECT t.work_date, t.shift, count(DISTINCT t.employee_id) AS employees,
       count(DISTINCT t.employee_id) FILTER (WHERE lower(s.role) = 'manager') AS managers
FROM timesheets t LEFT JOIN staff s ON s.employee_id = t.employee_id GROUP BY 1, 2
