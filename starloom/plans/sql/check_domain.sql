SELECT 'films' AS table_name, check_name, violations, violations = 0 AS passed FROM (
  SELECT 'rating_enum' AS check_name, count(*) FILTER (WHERE rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')) AS violations FROM films
  UNION ALL SELECT 'release_year_range', count(*) FILTER (WHERE release_year NOT BETWEEN 1901 AND 2155) FROM films
  UNION ALL SELECT 'title_width', count(*) FILTER (WHERE length(title) > 255) FROM films
  UNION ALL SELECT 'rental_duration_positive', count(*) FILTER (WHERE NOT rental_duration > 0) FROM films)
