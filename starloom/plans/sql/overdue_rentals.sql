WITH a AS (SELECT TIMESTAMP '2024-12-31 00:00:00' AS t),
r AS (
  SELECT r.rental_id, r.customer_id, i.film_id, f.title, f.rental_duration,
         date_sub('day', r.rental_date, a.t) AS days
  FROM rentals r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN films f ON f.film_id = i.film_id, a
  WHERE r.rental_date <= a.t AND (r.return_date IS NULL OR r.return_date > a.t))
SELECT r.rental_id, r.customer_id, c.first_name || ' ' || c.last_name AS customer_name, r.film_id, r.title,
       CAST(r.days - r.rental_duration AS INTEGER) AS days_overdue
FROM r LEFT JOIN patrons c ON c.customer_id = r.customer_id
WHERE r.days > r.rental_duration
