WITH t AS (
  SELECT i.store_id, CAST(sum(p.amount) AS DECIMAL(25,2)) AS total_sales
  FROM (SELECT DISTINCT * FROM payments) p JOIN rentals r ON r.rental_id = p.rental_id
  JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY i.store_id)
SELECT t.store_id, s.city || ',' || s.country AS store, s.manager_first_name || ' ' || s.manager_last_name AS manager,
       t.total_sales
FROM t LEFT JOIN stores s ON s.store_id = t.store_id ORDER BY s.country, s.city
