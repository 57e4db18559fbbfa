WITH p AS (
  SELECT TRY_CAST(userId AS INTEGER) AS user_id, firstName, lastName, gender, level, ts, sessionId, itemInSession
  FROM listen_log WHERE page = 'NextSong' AND regexp_replace(userId, '\s', '', 'g') <> ''),
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession) AS fst,
            row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS lst
  FROM p)
SELECT f.user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
FROM r f JOIN r l ON f.user_id IS NOT DISTINCT FROM l.user_id AND l.lst = 1
WHERE f.fst = 1
