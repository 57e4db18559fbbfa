SELECT inventory_id, arg_max(customer_id, (rental_date, rental_id)) AS customer_id
FROM rentals WHERE return_date IS NULL GROUP BY inventory_id
