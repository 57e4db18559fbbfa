WITH e AS (SELECT * FROM listen_log WHERE artist IS NOT NULL AND artist <> '')
SELECT 'session_items' AS table_name, count(*) AS rows FROM (SELECT DISTINCT sessionId, itemInSession FROM e)
UNION ALL
SELECT 'user_sessions', count(*) FROM (
  SELECT DISTINCT CASE WHEN regexp_replace(userId, '\s', '', 'g') <> '' THEN TRY_CAST(userId AS INTEGER) END, sessionId, itemInSession FROM e)
UNION ALL
SELECT 'song_listeners', count(*) FROM (
  SELECT DISTINCT song, CASE WHEN regexp_replace(userId, '\s', '', 'g') <> '' THEN TRY_CAST(userId AS INTEGER) END FROM e)
