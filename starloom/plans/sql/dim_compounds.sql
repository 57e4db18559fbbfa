SELECT row_number() OVER (ORDER BY compound_name COLLATE C) AS compound_id, compound_name
FROM (SELECT DISTINCT compound_name FROM usage_estimates WHERE compound_name IS NOT NULL)
