WITH /*BILLS*/,
t AS (SELECT movie_id, year, min(name) OVER (PARTITION BY replace(strip_accents(lower(name)), 'ß', 'ss'), year) AS title FROM movies)
SELECT t.title AS name, t.year, CAST(year(b.date_returned) AS INTEGER) AS return_year, count(*) AS payments,
       CAST(sum(b.amount) AS DECIMAL(20,2)) AS revenue
FROM bills b JOIN t ON t.movie_id = b.movie_id GROUP BY 1, 2, 3
