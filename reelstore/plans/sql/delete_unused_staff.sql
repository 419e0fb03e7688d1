WITH s AS (
  SELECT employee_id,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM rentals) x WHERE x.employee_id = staff.employee_id) AS rentals,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM timesheets) x WHERE x.employee_id = staff.employee_id) AS sheets,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM payments) x WHERE x.employee_id = staff.employee_id) AS payments_left
  FROM staff)
SELECT employee_id, rentals = 0 AS deleted, rentals, CASE WHEN rentals = 0 THEN sheets ELSE 0 END AS timesheets_removed,
       payments_left
FROM s
