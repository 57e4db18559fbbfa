WITH staged AS (
  SELECT compound_name, year, state_code, county_code,
         TRY_CAST(CASE WHEN regexp_replace(high_est, '\s', '', 'g') <> '' THEN trim(high_est) END AS DECIMAL(18,5)) AS high_est,
         coalesce((regexp_replace(low_est, '\s', '', 'g') <> '' AND TRY_CAST(trim(low_est) AS DECIMAL(18,5)) IS NULL), false)
         OR coalesce((regexp_replace(high_est, '\s', '', 'g') <> '' AND TRY_CAST(trim(high_est) AS DECIMAL(18,5)) IS NULL), false) AS bad
  FROM usage_estimates),
counties AS (SELECT DISTINCT state_code, county_code FROM county_dictionary),
y AS (
  SELECT s.compound_name, s.year, CAST(sum(s.high_est) AS DECIMAL(28,5)) AS high_total
  FROM staged s JOIN counties c ON c.state_code = s.state_code AND c.county_code = s.county_code
  WHERE NOT s.bad AND s.compound_name IS NOT NULL GROUP BY 1, 2)
SELECT y.compound_name, y.year, y.high_total,
       CASE WHEN p.high_total IS NOT NULL AND p.high_total <> 0 AND y.high_total IS NOT NULL
            THEN 100.0 * CAST(y.high_total - p.high_total AS DOUBLE) / CAST(p.high_total AS DOUBLE) END AS pct_change
FROM y LEFT JOIN y p ON p.compound_name = y.compound_name AND p.year = y.year - 1
