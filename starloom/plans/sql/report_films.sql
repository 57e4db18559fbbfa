SELECT f.film_id AS fid, f.title, f.description, f.category_name AS category, f.rental_rate AS price, f.length,
       f.rating, string_agg(a.first_name || ' ' || a.last_name, ', ' ORDER BY a.first_name || ' ' || a.last_name COLLATE C) AS actors
FROM films f JOIN film_actors fa ON fa.film_id = f.film_id JOIN actors a ON a.actor_id = fa.actor_id
WHERE f.category_name IS NOT NULL
GROUP BY f.film_id, f.title, f.description, f.category_name, f.rental_rate, f.length, f.rating
