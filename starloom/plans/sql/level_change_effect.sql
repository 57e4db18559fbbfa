WITH r AS (
  SELECT TRY_CAST(userId AS INTEGER) AS user_id, * FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM listen_log)
  WHERE regexp_replace(userId, '\s', '', 'g') <> ''),
m AS (SELECT user_id, ts, last(level ORDER BY sessionId, itemInSession, level) AS level FROM r GROUP BY ALL),
c AS (SELECT * FROM m QUALIFY level <> lag(level) OVER (PARTITION BY user_id ORDER BY ts))
SELECT c.user_id, epoch_ms(c.ts) AS changed_at, c.level AS new_level,
  count(*) FILTER (p.ts < c.ts) AS plays_before, count(*) FILTER (p.ts >= c.ts) AS plays_after
FROM c LEFT JOIN r p ON p.page = 'NextSong' AND p.user_id = c.user_id
  AND p.ts >= c.ts - 14 * 86400000 AND p.ts < c.ts + 14 * 86400000
GROUP BY ALL
