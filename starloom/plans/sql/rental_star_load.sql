SELECT payment_id, CAST(strftime(payment_date, '%Y%m%d') AS INTEGER) AS date_key, p.customer_id, film_id, store_id, amount
FROM (SELECT DISTINCT ON (payment_id) * FROM payments) p
LEFT JOIN rentals r USING (rental_id) LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
