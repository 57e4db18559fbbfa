WITH played AS (
  SELECT DISTINCT sessionId, lower(trim(song)) AS song, lower(trim(artist)) AS artist
  FROM listen_log WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL),
pairs AS (
  SELECT a.song, a.artist, b.song AS companion_song, b.artist AS companion_artist, count(*) AS sessions
  FROM played a JOIN played b ON a.sessionId = b.sessionId AND (a.song <> b.song OR a.artist <> b.artist)
  GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY song, artist ORDER BY sessions DESC, companion_song, companion_artist) AS rank FROM pairs)
SELECT song, artist, rank, companion_song, companion_artist, sessions FROM ranked WHERE rank <= 10
