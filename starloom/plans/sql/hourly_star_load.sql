WITH p AS (
  SELECT *, epoch_ms((ts // 1000) * 1000) AS start_time FROM listen_log WHERE page = 'NextSong')
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(p.start_time, '%Y-%m-%d %H:%M:%S')) AS playid,
       p.start_time,
       CASE WHEN regexp_replace(p.userId, '\s', '', 'g') <> '' THEN TRY_CAST(p.userId AS INTEGER) END AS userid,
       p.level, s.song_id AS songid, s.artist_id AS artistid, p.sessionId AS sessionid, p.location,
       p.userAgent AS user_agent
FROM p LEFT JOIN song_records s
  ON s.title = p.song AND s.artist_name = p.artist AND round(s.duration, 0) = round(p.length, 0)
