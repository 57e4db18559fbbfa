SELECT customer_id AS id, first_name || ' ' || last_name AS name, address, postal_code AS zip_code, phone, city,
       country, CASE WHEN activebool THEN 'active' ELSE '' END AS notes, store_id AS sid
FROM patrons
