WITH staged AS (
  SELECT compound_name, year, state_code, county_code,
         TRY_CAST(CASE WHEN regexp_replace(high_est, '\s', '', 'g') <> '' THEN trim(high_est) END AS DECIMAL(18,5)) AS high_est
  FROM usage_estimates
  WHERE NOT coalesce(regexp_replace(low_est, '\s', '', 'g') <> '' AND TRY_CAST(trim(low_est) AS DECIMAL(18,5)) IS NULL, false)
    AND NOT coalesce(regexp_replace(high_est, '\s', '', 'g') <> '' AND TRY_CAST(trim(high_est) AS DECIMAL(18,5)) IS NULL, false)),
counties AS (SELECT state_code, county_code, min(county_name) AS county_name FROM county_dictionary GROUP BY 1, 2),
states AS (
  SELECT state_code, state_name FROM county_dictionary GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY state_code ORDER BY count(*) DESC, state_name) = 1),
totals AS (
  SELECT compound_name, year, s.state_code, s.county_code, county_name, state_name,
         CAST(sum(high_est) AS DECIMAL(28,5)) AS high_total
  FROM staged s JOIN counties c ON s.state_code = c.state_code AND s.county_code = c.county_code
  JOIN states t ON t.state_code = s.state_code
  WHERE compound_name IS NOT NULL GROUP BY ALL HAVING sum(high_est) IS NOT NULL)
SELECT *, rank() OVER (PARTITION BY compound_name, year ORDER BY high_total DESC) AS rank FROM totals QUALIFY rank <= 10
