WITH s AS (SELECT * FROM song_records WHERE song_id IS NOT NULL),
p AS (SELECT song, artist, length, count(*) AS plays FROM listen_log WHERE page = 'NextSong' GROUP BY 1, 2, 3),
missed AS (
  SELECT * FROM p WHERE NOT EXISTS (
    SELECT 1 FROM s WHERE s.title = p.song AND s.artist_name = p.artist AND round(s.duration, 0) = round(p.length, 0)))
SELECT song, artist, length, plays, song_id, round(abs(duration - length), 5) AS length_gap
FROM missed LEFT JOIN s ON lower(trim(s.title)) = lower(trim(song)) AND lower(trim(s.artist_name)) = lower(trim(artist))
QUALIFY row_number() OVER (PARTITION BY song, artist, length
                           ORDER BY round(abs(duration - length), 5) NULLS LAST, song_id COLLATE C) = 1
