SELECT table_name, check_name, violations, violations = 0 AS passed FROM (
  SELECT 'film_actors' AS table_name, 'film_actors.film_id' AS check_name, count(*) AS violations FROM film_actors c
    WHERE c.film_id IS NOT NULL AND c.film_id NOT IN (SELECT film_id FROM films WHERE film_id IS NOT NULL)
  UNION ALL SELECT 'film_actors', 'film_actors.actor_id', count(*) FROM film_actors c
    WHERE c.actor_id IS NOT NULL AND c.actor_id NOT IN (SELECT actor_id FROM actors WHERE actor_id IS NOT NULL)
  UNION ALL SELECT 'inventory', 'inventory.film_id', count(*) FROM inventory c
    WHERE c.film_id IS NOT NULL AND c.film_id NOT IN (SELECT film_id FROM films WHERE film_id IS NOT NULL)
  UNION ALL SELECT 'inventory', 'inventory.store_id', count(*) FROM inventory c
    WHERE c.store_id IS NOT NULL AND c.store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)
  UNION ALL SELECT 'patrons', 'patrons.store_id', count(*) FROM patrons c
    WHERE c.store_id IS NOT NULL AND c.store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)
  UNION ALL SELECT 'rentals', 'rentals.inventory_id', count(*) FROM rentals c
    WHERE c.inventory_id IS NOT NULL AND c.inventory_id NOT IN (SELECT inventory_id FROM inventory WHERE inventory_id IS NOT NULL)
  UNION ALL SELECT 'rentals', 'rentals.customer_id', count(*) FROM rentals c
    WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM patrons WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'rentals', 'rentals.staff_id', count(*) FROM rentals c
    WHERE c.staff_id IS NOT NULL AND c.staff_id NOT IN (SELECT manager_staff_id FROM stores WHERE manager_staff_id IS NOT NULL)
  UNION ALL SELECT 'payments', 'payments.rental_id', count(*) FROM payments c
    WHERE c.rental_id IS NOT NULL AND c.rental_id NOT IN (SELECT rental_id FROM rentals WHERE rental_id IS NOT NULL)
  UNION ALL SELECT 'payments', 'payments.customer_id', count(*) FROM payments c
    WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM patrons WHERE customer_id IS NOT NULL))
