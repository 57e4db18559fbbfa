SELECT f.category_name AS category, CAST(sum(p.amount) AS DECIMAL(25,2)) AS total_sales
FROM (SELECT DISTINCT * FROM payments) p JOIN rentals r ON r.rental_id = p.rental_id
JOIN inventory i ON i.inventory_id = r.inventory_id JOIN films f ON f.film_id = i.film_id
WHERE f.category_name IS NOT NULL
GROUP BY f.category_name ORDER BY total_sales DESC
