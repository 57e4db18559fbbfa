WITH r AS (
  SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id, level, ts, sessionId, itemInSession
  FROM listen_log WHERE regexp_replace(userId, '\s', '', 'g') <> ''),
l AS (SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession, level) AS prev FROM r),
s AS (SELECT user_id, level, ts, sessionId, itemInSession FROM l WHERE prev IS NULL OR prev <> level)
SELECT user_id, level, epoch_ms(ts) AS valid_from,
       epoch_ms(lead(ts) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession)) AS valid_to,
       lead(ts) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession) IS NULL AS is_current
FROM s
