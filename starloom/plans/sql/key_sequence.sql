SELECT 1000 + row_number() OVER (ORDER BY payment_date, payment_id) AS surrogate_id, payment_id, payment_date
FROM (SELECT DISTINCT * FROM payments)
