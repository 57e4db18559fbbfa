SELECT r.rental_id, r.inventory_id, i.film_id, i.store_id FROM rentals r JOIN inventory i ON i.inventory_id = r.inventory_id
