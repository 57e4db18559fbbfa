WITH staged AS (
  SELECT compound_name, year, state_code, county_code,
         coalesce((regexp_replace(low_est, '\s', '', 'g') <> '' AND TRY_CAST(trim(low_est) AS DECIMAL(18,5)) IS NULL), false)
         OR coalesce((regexp_replace(high_est, '\s', '', 'g') <> '' AND TRY_CAST(trim(high_est) AS DECIMAL(18,5)) IS NULL), false) AS bad
  FROM usage_estimates),
counties AS (SELECT DISTINCT state_code, county_code FROM county_dictionary),
per_state AS (SELECT state_code, count(*) AS counties FROM counties GROUP BY 1),
reporting AS (
  SELECT s.state_code, s.year, count(DISTINCT (s.state_code, s.county_code)) AS reporting
  FROM staged s JOIN counties c ON c.state_code = s.state_code AND c.county_code = s.county_code
  WHERE NOT s.bad AND s.compound_name IS NOT NULL GROUP BY 1, 2),
states AS (
  SELECT state_code, arg_min(state_name, (-n, state_name)) AS state_name
  FROM (SELECT state_code, state_name, count(*) AS n FROM county_dictionary GROUP BY 1, 2) GROUP BY state_code)
SELECT r.state_code, st.state_name, r.year, p.counties, r.reporting, r.reporting / p.counties AS coverage
FROM reporting r JOIN per_state p ON p.state_code = r.state_code LEFT JOIN states st ON st.state_code = r.state_code
