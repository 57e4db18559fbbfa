WITH f AS (
  SELECT s.artist_id, s.song_id, p.level,
         CASE WHEN regexp_replace(p.userId, '\s', '', 'g') <> '' THEN TRY_CAST(p.userId AS INTEGER) END AS userid
  FROM (SELECT * FROM listen_log WHERE page = 'NextSong') p
  JOIN song_records s
    ON s.title = p.song AND s.artist_name = p.artist AND round(s.duration, 0) = round(p.length, 0)
  WHERE s.artist_id IS NOT NULL)
SELECT artist_id, count(*) AS plays, count(DISTINCT userid) AS listeners, count(DISTINCT song_id) AS songs,
       count(*) FILTER (WHERE level = 'paid') / count(*) AS paid_share
FROM f GROUP BY artist_id
