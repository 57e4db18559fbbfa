WITH fa AS (
  SELECT DISTINCT a.actor_id, f.category_name, f.title
  FROM film_actors a JOIN films f ON f.film_id = a.film_id WHERE f.category_name IS NOT NULL),
parts AS (
  SELECT DISTINCT actor_id, category_name || ': ' || string_agg(title, ', ' ORDER BY title COLLATE C) AS part
  FROM fa GROUP BY actor_id, category_name),
info AS (SELECT actor_id, string_agg(part, ', ' ORDER BY part COLLATE C) AS film_info FROM parts GROUP BY actor_id)
SELECT a.actor_id, a.first_name, a.last_name, info.film_info FROM actors a LEFT JOIN info ON info.actor_id = a.actor_id
