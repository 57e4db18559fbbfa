WITH p AS (SELECT *, epoch_ms((ts // 1000) * 1000) AS start_time FROM listen_log WHERE page = 'NextSong'),
songplays AS (
  SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(p.start_time, '%Y-%m-%d %H:%M:%S')) AS playid, p.start_time
  FROM p LEFT JOIN song_records s
    ON s.title = p.song AND s.artist_name = p.artist AND round(s.duration, 0) = round(p.length, 0)),
users AS (
  SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id, firstName, lastName, gender, level
  FROM listen_log WHERE page = 'NextSong' AND regexp_replace(userId, '\s', '', 'g') <> ''),
songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records WHERE song_id IS NOT NULL),
artists AS (
  SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
  FROM song_records WHERE artist_id IS NOT NULL),
tm AS (SELECT start_time FROM songplays WHERE start_time IS NOT NULL),
k AS (
  SELECT 'songplays' AS t, playid AS k FROM songplays
  UNION ALL SELECT 'users', CAST(user_id AS VARCHAR) FROM users
  UNION ALL SELECT 'songs', song_id FROM songs
  UNION ALL SELECT 'artists', artist_id FROM artists
  UNION ALL SELECT 'time', CAST(start_time AS VARCHAR) FROM tm),
stats AS (
  SELECT t, count(*) AS n, count(*) FILTER (WHERE k IS NULL) AS nulls FROM k GROUP BY t),
reps AS (SELECT t, count(*) AS r FROM (SELECT t, k FROM k GROUP BY t, k HAVING count(*) > 1) GROUP BY t),
names AS (SELECT unnest(['songplays', 'users', 'songs', 'artists', 'time']) AS t),
r AS (
  SELECT names.t AS table_name, 'not_empty' AS check_name, CASE WHEN coalesce(stats.n, 0) = 0 THEN 1 ELSE 0 END AS violations
  FROM names LEFT JOIN stats ON stats.t = names.t
  UNION ALL
  SELECT names.t, 'unique_key', coalesce(reps.r, 0) FROM names LEFT JOIN reps ON reps.t = names.t
  UNION ALL
  SELECT names.t, 'not_null_key', coalesce(stats.nulls, 0) FROM names LEFT JOIN stats ON stats.t = names.t)
SELECT table_name, check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM r
