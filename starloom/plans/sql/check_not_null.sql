SELECT 'listen_log' AS table_name, check_name, violations, violations = 0 AS passed FROM (
UNPIVOT (
  SELECT count(*) FILTER (WHERE artist IS NULL) AS artist, count(*) FILTER (WHERE auth IS NULL) AS auth,
         count(*) FILTER (WHERE firstName IS NULL) AS firstName, count(*) FILTER (WHERE gender IS NULL) AS gender,
         count(*) FILTER (WHERE itemInSession IS NULL) AS itemInSession, count(*) FILTER (WHERE lastName IS NULL) AS lastName,
         count(*) FILTER (WHERE length IS NULL) AS length, count(*) FILTER (WHERE level IS NULL) AS level,
         count(*) FILTER (WHERE location IS NULL) AS location, count(*) FILTER (WHERE method IS NULL) AS method,
         count(*) FILTER (WHERE page IS NULL) AS page, count(*) FILTER (WHERE registration IS NULL) AS registration,
         count(*) FILTER (WHERE sessionId IS NULL) AS sessionId, count(*) FILTER (WHERE song IS NULL) AS song,
         count(*) FILTER (WHERE status IS NULL) AS status, count(*) FILTER (WHERE ts IS NULL) AS ts,
         count(*) FILTER (WHERE userAgent IS NULL) AS userAgent, count(*) FILTER (WHERE userId IS NULL) AS userId,
         count(*) FILTER (WHERE source_file IS NULL) AS source_file
  FROM listen_log)
ON COLUMNS(*) INTO NAME check_name VALUE violations
)
