SELECT c.seq, c.changed_by, s.role, c.table_name, c.action,
       coalesce(CASE WHEN lower(s.role) = 'manager' THEN true
                     WHEN lower(s.role) = 'employee' THEN lower(c.table_name) IN ('customer', 'email', 'rental', 'payment')
                                                          AND lower(c.action) IN ('insert', 'update', 'delete')
                     ELSE false END, false) AS allowed
FROM row_changes c LEFT JOIN staff s ON s.employee_id = c.changed_by
