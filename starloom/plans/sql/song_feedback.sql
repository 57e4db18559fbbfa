WITH r AS (
  SELECT *, row_number() OVER () AS id FROM (
    SELECT DISTINCT * EXCLUDE (source_file) FROM listen_log
    WHERE page IN ('NextSong', 'Thumbs Up', 'Thumbs Down', 'Add to Playlist'))),
credited AS (
  SELECT r.page, p.song, p.artist
  FROM r JOIN r p ON p.page = 'NextSong' AND p.sessionId = r.sessionId
    AND (p.ts < r.ts OR p.ts = r.ts AND p.itemInSession < r.itemInSession)
  WHERE r.page <> 'NextSong'
  QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY p.ts DESC, p.itemInSession DESC,
    p.song DESC NULLS LAST, p.artist DESC NULLS LAST) = 1
  UNION ALL SELECT page, song, artist FROM r WHERE page = 'NextSong')
SELECT song, artist, count(*) FILTER (page = 'NextSong') AS plays, count(*) FILTER (page = 'Thumbs Up') AS thumbs_up,
  count(*) FILTER (page = 'Thumbs Down') AS thumbs_down, count(*) FILTER (page = 'Add to Playlist') AS playlist_adds
FROM credited GROUP BY ALL
