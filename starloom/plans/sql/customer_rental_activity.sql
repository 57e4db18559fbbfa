WITH p AS (SELECT rental_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY rental_id),
r AS (
  SELECT r.customer_id, CAST(date_trunc('month', r.rental_date) AS DATE) AS month, i.film_id,
         r.return_date IS NOT NULL AND date_sub('day', r.rental_date, r.return_date) > f.rental_duration AS is_late,
         p.paid
  FROM rentals r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
  LEFT JOIN films f ON f.film_id = i.film_id LEFT JOIN p ON p.rental_id = r.rental_id)
SELECT customer_id, month, count(*) AS rentals, count(DISTINCT film_id) AS films,
       count(*) FILTER (WHERE is_late) AS late, CAST(coalesce(sum(paid), 0) AS DECIMAL(25,2)) AS paid
FROM r GROUP BY customer_id, month
