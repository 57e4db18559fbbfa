WITH n AS (
  SELECT fa.film_id,
         upper(substr(a.first_name, 1, 1)) || lower(substr(a.first_name, 2)) ||
         upper(substr(a.last_name, 1, 1)) || lower(substr(a.last_name, 2)) AS name
  FROM film_actors fa JOIN actors a ON a.actor_id = fa.actor_id)
SELECT f.film_id AS fid, f.title, f.description, f.category_name AS category, f.rental_rate AS price, f.length,
       f.rating, string_agg(n.name, ', ' ORDER BY n.name COLLATE C) AS actors
FROM films f JOIN n ON n.film_id = f.film_id
WHERE f.category_name IS NOT NULL
GROUP BY f.film_id, f.title, f.description, f.category_name, f.rental_rate, f.length, f.rating
