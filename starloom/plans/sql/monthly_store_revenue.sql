WITH s AS (
  SELECT i.store_id, CAST(date_trunc('month', p.payment_date) AS DATE) AS month, p.amount
  FROM (SELECT DISTINCT * FROM payments) p JOIN rentals r ON r.rental_id = p.rental_id
  JOIN inventory i ON i.inventory_id = r.inventory_id),
m AS (SELECT store_id, month, CAST(sum(amount) AS DECIMAL(25,2)) AS revenue, count(*) AS payments FROM s GROUP BY 1, 2)
SELECT m.store_id, m.month, m.revenue, m.payments,
       CASE WHEN q.revenue IS NOT NULL AND q.revenue <> 0
            THEN 100.0 * CAST(m.revenue - q.revenue AS DOUBLE) / CAST(q.revenue AS DOUBLE) END AS pct_change
FROM m LEFT JOIN m q ON q.store_id = m.store_id AND q.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
