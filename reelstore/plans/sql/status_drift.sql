WITH r AS (SELECT DISTINCT r.rental_id, r.date_issued, rr.movie_id FROM rentals r JOIN rental_rates rr ON rr.rental_rate_id = r.rental_rate_id),
latest AS (SELECT movie_id, arg_max(rental_id, (date_issued, rental_id)) AS last_rental_id FROM r GROUP BY 1),
pay AS (SELECT rental_id, bool_or(lower(status) = 'lost') AS any_lost FROM payments GROUP BY 1),
imp AS (SELECT m.movie_id, m.status AS stored_status,
               CASE WHEN l.movie_id IS NULL THEN 'in stock' WHEN p.rental_id IS NULL THEN 'rented'
                    WHEN p.any_lost THEN 'lost' ELSE 'in stock' END AS implied_status,
               l.last_rental_id
        FROM movies m LEFT JOIN latest l ON l.movie_id = m.movie_id LEFT JOIN pay p ON p.rental_id = l.last_rental_id)
SELECT * FROM imp WHERE lower(stored_status) <> implied_status
