SELECT 'renters' AS table_name, 'name_length' AS rule, CAST(customer_id AS VARCHAR) AS row_key FROM renters WHERE length(name) > 55
UNION SELECT 'renters', 'phone_length', CAST(customer_id AS VARCHAR) FROM renters WHERE length(phone_number) > 12
UNION SELECT 'movies', 'title_length', CAST(movie_id AS VARCHAR) FROM movies WHERE length(name) > 45
UNION SELECT 'renter_emails', 'email_length', CAST(customer_id AS VARCHAR) || '|' || email FROM renter_emails WHERE length(email) > 255
UNION SELECT 'staff', 'name_length', CAST(employee_id AS VARCHAR) FROM staff WHERE length(name) > 255
UNION SELECT 'staff', 'password_length', CAST(employee_id AS VARCHAR) FROM staff WHERE length(password) > 255
UNION SELECT 'movies', 'year_range', CAST(movie_id AS VARCHAR) FROM movies WHERE NOT (year = 0 OR year BETWEEN 1901 AND 2155)
