SELECT i.inventory_id,
       NOT EXISTS (SELECT 1 FROM rentals r WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL) AS in_stock
FROM inventory i
