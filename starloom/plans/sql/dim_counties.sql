SELECT row_number() OVER (ORDER BY state_code, county_code) AS county_id, state_code, county_code,
       min(county_name COLLATE C) AS county_name
FROM county_dictionary GROUP BY state_code, county_code
