SELECT DISTINCT 'renters' AS table_name, 'unique_phone' AS rule, CAST(a.customer_id AS VARCHAR) AS row_key
FROM renters a JOIN renters b ON a.phone_number = b.phone_number AND a.customer_id <> b.customer_id
UNION
SELECT DISTINCT 'staff', 'unique_password', CAST(a.employee_id AS VARCHAR)
FROM staff a JOIN staff b ON a.password = b.password AND a.employee_id <> b.employee_id
