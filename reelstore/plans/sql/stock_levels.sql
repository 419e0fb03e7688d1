SELECT min(name) AS name, year,
       count(*) FILTER (WHERE lower(status) = 'in stock') AS in_stock,
       count(*) FILTER (WHERE lower(status) = 'rented') AS rented,
       count(*) FILTER (WHERE lower(status) = 'lost') AS lost
FROM movies GROUP BY replace(strip_accents(lower(name)), 'ß', 'ss'), year
