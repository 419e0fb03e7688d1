SELECT 'renters' AS table_name, count(*) AS rows_written FROM renters
UNION ALL SELECT 'movies', count(*) FROM movies
UNION ALL SELECT 'rentals', count(*) FROM rentals
UNION ALL SELECT 'payments', count(*) FROM payments
