WITH c AS (SELECT state_code, state_name, count(*) AS n FROM county_dictionary GROUP BY 1, 2)
SELECT state_code, arg_min(state_name, (-n, state_name)) AS state_name FROM c GROUP BY state_code
