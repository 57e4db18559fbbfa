SELECT table_name, check_name, violations, violations = 0 AS passed FROM (
  SELECT 'counties' AS table_name, 'counties_key' AS check_name, count(*) AS violations FROM (
    SELECT state_code, county_code FROM county_dictionary GROUP BY 1, 2 HAVING count(*) > 1)
  UNION ALL
  SELECT 'states', 'states_key', count(*) FROM (
    SELECT state_code FROM (SELECT DISTINCT state_code, state_name FROM county_dictionary) GROUP BY 1 HAVING count(*) > 1)
  UNION ALL
  SELECT 'compounds', 'compounds_key', count(*) FROM (
    SELECT upper(trim(compound_name)) FROM (SELECT DISTINCT compound_name FROM usage_estimates) GROUP BY 1 HAVING count(*) > 1))
