WITH f AS (
  SELECT epoch_ms((p.ts // 1000) * 1000) AS start_time,
         CASE WHEN regexp_replace(p.userId, '\s', '', 'g') <> '' THEN TRY_CAST(p.userId AS INTEGER) END AS userid
  FROM (SELECT * FROM listen_log WHERE page = 'NextSong') p
  LEFT JOIN song_records s
    ON s.title = p.song AND s.artist_name = p.artist AND round(s.duration, 0) = round(p.length, 0))
SELECT CAST(hour(start_time) AS INTEGER) AS hour, CAST(dayofweek(start_time) AS INTEGER) AS weekday,
       count(*) AS plays, count(DISTINCT userid) AS listeners
FROM f GROUP BY 1, 2
