WITH eff AS (SELECT TIMESTAMP '2024-06-30 23:59:59' AS t),
p AS (SELECT DISTINCT * FROM payments),
r AS (
  SELECT r.customer_id, f.rental_rate,
         CASE WHEN r.return_date IS NOT NULL
              THEN greatest(date_sub('day', r.rental_date, r.return_date) - f.rental_duration, 0) ELSE 0 END AS late
  FROM rentals r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN films f ON f.film_id = i.film_id, eff
  WHERE r.rental_date <= eff.t),
fees AS (SELECT customer_id, sum(rental_rate) AS fees, sum(late) AS late FROM r GROUP BY customer_id),
paid AS (SELECT customer_id, sum(amount) AS paid FROM p, eff WHERE payment_date <= eff.t GROUP BY customer_id)
SELECT c.customer_id,
       CAST(coalesce(fees.fees, 0) + coalesce(fees.late, 0) - coalesce(paid.paid, 0) AS DECIMAL(20,2)) AS balance
FROM patrons c LEFT JOIN fees ON fees.customer_id = c.customer_id LEFT JOIN paid ON paid.customer_id = c.customer_id
