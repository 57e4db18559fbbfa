WITH k AS (SELECT DISTINCT state_code, county_code FROM county_dictionary),
f AS (
  SELECT u.compound_name, u.year, u.state_code, u.county_code, 'no_compound' AS reason
  FROM usage_estimates u WHERE u.compound_name IS NULL
  UNION ALL
  SELECT u.compound_name, u.year, u.state_code, u.county_code, 'no_county'
  FROM usage_estimates u LEFT JOIN k ON k.state_code = u.state_code AND k.county_code = u.county_code
  WHERE k.state_code IS NULL)
SELECT compound_name, year, state_code, county_code, reason, count(*) AS rows FROM f GROUP BY ALL
