SELECT film_id, store_id, inventory_id FROM inventory i
WHERE NOT EXISTS (SELECT 1 FROM rentals r WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL)
