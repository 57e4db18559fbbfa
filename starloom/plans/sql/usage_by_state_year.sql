WITH staged AS (
  SELECT compound_name, year, state_code, county_code,
         TRY_CAST(CASE WHEN regexp_replace(low_est, '\s', '', 'g') <> '' THEN trim(low_est) END AS DECIMAL(18,5)) AS low_est,
         TRY_CAST(CASE WHEN regexp_replace(high_est, '\s', '', 'g') <> '' THEN trim(high_est) END AS DECIMAL(18,5)) AS high_est,
         coalesce((regexp_replace(low_est, '\s', '', 'g') <> '' AND TRY_CAST(trim(low_est) AS DECIMAL(18,5)) IS NULL), false)
         OR coalesce((regexp_replace(high_est, '\s', '', 'g') <> '' AND TRY_CAST(trim(high_est) AS DECIMAL(18,5)) IS NULL), false) AS bad
  FROM usage_estimates),
counties AS (SELECT DISTINCT state_code, county_code FROM county_dictionary),
fact AS (
  SELECT s.* FROM staged s JOIN counties c ON c.state_code = s.state_code AND c.county_code = s.county_code
  WHERE NOT s.bad AND s.compound_name IS NOT NULL),
states AS (
  SELECT state_code, arg_min(state_name, (-n, state_name)) AS state_name
  FROM (SELECT state_code, state_name, count(*) AS n FROM county_dictionary GROUP BY 1, 2) GROUP BY state_code)
SELECT st.state_name, f.compound_name, f.year, count(DISTINCT (f.state_code, f.county_code)) AS counties,
       CAST(sum(f.low_est) AS DECIMAL(28,5)) AS low_total, CAST(sum(f.high_est) AS DECIMAL(28,5)) AS high_total,
       count(*) AS rows
FROM fact f JOIN states st ON st.state_code = f.state_code
GROUP BY st.state_name, f.compound_name, f.year
