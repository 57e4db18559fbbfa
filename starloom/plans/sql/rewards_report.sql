WITH q AS (
  SELECT customer_id FROM (SELECT DISTINCT * FROM payments)
  WHERE payment_date >= TIMESTAMP '2024-03-01' AND payment_date < TIMESTAMP '2024-04-01'
  GROUP BY customer_id HAVING count(*) > 3 AND sum(amount) > 10.00)
SELECT customer_id, store_id, first_name, last_name, email FROM patrons WHERE customer_id IN (SELECT customer_id FROM q)
