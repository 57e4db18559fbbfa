WITH v AS (
  SELECT 'song_records' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM song_records) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'listen_log' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM listen_log) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'usage_estimates' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM usage_estimates) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'county_dictionary' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM county_dictionary) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
SELECT table_name, column_name, count(*) AS rows, count(*) FILTER (value IS NULL) AS nulls,
  count(*) FILTER (is_text AND NOT regexp_matches(value, '\S')) AS blanks, count(DISTINCT value) AS distinct_values,
  CAST(max(CASE WHEN is_text THEN strlen(value) END) AS INTEGER) AS max_bytes
FROM v JOIN (SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text FROM information_schema.columns)
USING (table_name, column_name) GROUP BY ALL
