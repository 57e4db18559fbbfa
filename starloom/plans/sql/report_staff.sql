SELECT manager_staff_id AS id, manager_first_name || ' ' || manager_last_name AS name, address,
       postal_code AS zip_code, phone, city, country, store_id AS sid
FROM stores
