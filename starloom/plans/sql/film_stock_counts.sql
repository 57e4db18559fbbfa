WITH c AS (
  SELECT i.film_id, i.store_id, count(*) AS copies,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM rentals r WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL)) AS out
  FROM inventory i GROUP BY i.film_id, i.store_id)
SELECT c.film_id, c.store_id, f.title, c.copies, c.copies - c.out AS in_stock, c.out
FROM c LEFT JOIN films f ON f.film_id = c.film_id
