WITH f AS (
  SELECT s.song_id, CAST(date_trunc('month', epoch_ms((p.ts // 1000) * 1000)) AS DATE) AS month
  FROM (SELECT * FROM listen_log WHERE page = 'NextSong') p
  JOIN song_records s
    ON s.title = p.song AND s.artist_name = p.artist AND round(s.duration, 0) = round(p.length, 0)),
c AS (SELECT month, song_id, count(*) AS plays FROM f GROUP BY month, song_id),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY plays DESC) AS INTEGER) AS rank FROM c)
SELECT month, song_id, plays, rank FROM r WHERE rank <= 10
