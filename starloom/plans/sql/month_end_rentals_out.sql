WITH span AS (
  SELECT date_trunc('month', min(rental_date)) AS a, date_trunc('month', max(rental_date)) AS b FROM rentals),
months AS (SELECT CAST(unnest(generate_series(CAST(a AS TIMESTAMP), CAST(b AS TIMESTAMP), INTERVAL 1 MONTH)) AS TIMESTAMP) AS m FROM span),
cells AS (SELECT m, m + INTERVAL 1 MONTH AS cut, store_id
          FROM months, (SELECT DISTINCT store_id FROM inventory WHERE store_id IS NOT NULL)),
r AS (SELECT i.store_id, r.inventory_id, rental_date, return_date, rental_duration
      FROM rentals r JOIN inventory i ON i.inventory_id = r.inventory_id LEFT JOIN films f ON f.film_id = i.film_id)
SELECT last_day(m) AS month_end, c.store_id, count(DISTINCT inventory_id) AS copies_out,
       count(DISTINCT CASE WHEN date_sub('day', rental_date, cut) > rental_duration THEN inventory_id END) AS overdue
FROM cells c LEFT JOIN r ON r.store_id = c.store_id AND rental_date < cut AND (return_date IS NULL OR return_date >= cut)
GROUP BY 1, 2
