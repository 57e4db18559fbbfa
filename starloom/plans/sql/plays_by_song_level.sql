WITH f AS (
  SELECT s.song_id, p.level
  FROM (SELECT * FROM listen_log WHERE page = 'NextSong') p
  LEFT JOIN song_records s
    ON s.title = p.song AND s.artist_name = p.artist AND round(s.duration, 0) = round(p.length, 0))
SELECT song_id, level, count(*) AS plays FROM f GROUP BY song_id, level
