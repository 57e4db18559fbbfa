WITH r AS (
  SELECT i.inventory_id, i.film_id, i.store_id, rental_date AS a, coalesce(return_date, TIMESTAMP '9999-01-01') AS b
  FROM rentals JOIN inventory i USING (inventory_id) WHERE return_date IS NULL OR return_date > rental_date),
o AS (
  SELECT m.film_id, m.store_id, m.a AS moment, count(DISTINCT r.inventory_id) AS n
  FROM (SELECT DISTINCT film_id, store_id, a FROM r) m
  JOIN r ON r.film_id = m.film_id AND r.store_id = m.store_id AND r.a <= m.a AND r.b > m.a GROUP BY ALL),
p AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY film_id, store_id ORDER BY n DESC, moment) = 1)
SELECT film_id, store_id, count(*) AS copies, coalesce(any_value(n), 0) AS peak_out, any_value(moment) AS peak_from
FROM inventory LEFT JOIN p USING (film_id, store_id) GROUP BY ALL
