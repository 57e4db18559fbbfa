WITH p AS (
  SELECT year(payment_date) AS year, month(payment_date) AS month, c.country, c.city, p.customer_id, p.amount
  FROM (SELECT DISTINCT ON (payment_id) * FROM payments ORDER BY payment_id) p JOIN patrons c USING (customer_id))
SELECT year, month, country, city, CAST(sum(amount) AS DECIMAL(25, 2)) AS revenue, count(*) AS payments, count(DISTINCT customer_id) AS customers
FROM p
GROUP BY GROUPING SETS ((), (year), (year, month), (country), (year, country), (year, month, country),
                        (country, city), (year, country, city), (year, month, country, city))
