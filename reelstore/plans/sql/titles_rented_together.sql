WITH t AS (SELECT movie_id, year, min(name) OVER (PARTITION BY replace(strip_accents(lower(name)), 'ß', 'ss'), year) AS name FROM movies),
c AS (SELECT DISTINCT t.name, t.year, r.customer_id
      FROM rentals r JOIN rental_rates USING (rental_rate_id) JOIN t USING (movie_id)),
n AS (SELECT name, year, count(*) AS customers FROM c GROUP BY ALL),
p AS (SELECT a.name, a.year, b.name AS other_name, b.year AS other_year, count(*) AS shared
      FROM c a JOIN c b ON a.customer_id = b.customer_id AND (a.name, a.year) <> (b.name, b.year) GROUP BY ALL HAVING count(*) >= 2),
s AS (SELECT p.*, shared / (n.customers + o.customers - shared) AS similarity
      FROM p JOIN n ON n.name = p.name AND n.year = p.year JOIN n o ON o.name = other_name AND o.year = other_year)
SELECT *, CAST(row_number() OVER (PARTITION BY name, year ORDER BY similarity DESC, other_name, other_year) AS INTEGER) AS rank
FROM s QUALIFY rank <= 10
