WITH /*BILLS*/,
lost AS (SELECT DISTINCT movie_id FROM movies WHERE lower(status) = 'lost'),
r AS (SELECT DISTINCT rr.* FROM rental_rates rr JOIN lost USING (movie_id)),
x AS (SELECT DISTINCT r.movie_id, rentals.* FROM rentals JOIN r USING (rental_rate_id)),
p AS (SELECT DISTINCT x.movie_id, b.rental_id, b.coupon_id, b.employee_id, b.date_returned, b.status, b.amount FROM bills b JOIN x USING (rental_id)),
held AS (SELECT DISTINCT movie_id FROM x WHERE rental_id NOT IN (SELECT rental_id FROM payments WHERE rental_id IS NOT NULL)),
v AS (SELECT movie_id, movie_id NOT IN (SELECT movie_id FROM held) AS deleted FROM lost)
SELECT movie_id, deleted, CASE WHEN NOT deleted THEN 'open_rental' END AS reason,
       CASE WHEN deleted THEN (SELECT count(*) FROM r WHERE r.movie_id = v.movie_id) ELSE 0 END AS rates,
       CASE WHEN deleted THEN (SELECT count(*) FROM x WHERE x.movie_id = v.movie_id) ELSE 0 END AS rentals,
       CASE WHEN deleted THEN (SELECT count(*) FROM p WHERE p.movie_id = v.movie_id) ELSE 0 END AS payments,
       CASE WHEN deleted THEN coalesce((SELECT sum(amount) FROM p WHERE p.movie_id = v.movie_id), 0) ELSE 0 END::DECIMAL(20,2) AS billed
FROM v
