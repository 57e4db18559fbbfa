WITH p AS (
  SELECT row_number() OVER () AS pid, CAST(date_trunc('month', epoch_ms(ts)) AS DATE) AS month, song, artist, length
  FROM listen_log WHERE page = 'NextSong'),
m AS (
  SELECT p.pid, p.month,
    EXISTS (SELECT 1 FROM song_records s WHERE s.title = p.song AND s.artist_name = p.artist) AS m1,
    EXISTS (SELECT 1 FROM song_records s WHERE s.title = p.song AND s.artist_name = p.artist AND s.duration = p.length) AS m2,
    EXISTS (SELECT 1 FROM song_records s WHERE s.title = p.song AND s.artist_name = p.artist
            AND round(s.duration, 0) = round(p.length, 0)) AS m3
  FROM p)
SELECT month, 'title_artist' AS rule, count(*) AS plays, count(*) FILTER (WHERE m1) AS matched FROM m GROUP BY month
UNION ALL
SELECT month, 'title_artist_duration', count(*), count(*) FILTER (WHERE m2) FROM m GROUP BY month
UNION ALL
SELECT month, 'title_artist_rounded', count(*), count(*) FILTER (WHERE m3) FROM m GROUP BY month
