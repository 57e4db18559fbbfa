SELECT DISTINCT song_id, title, artist_id, year, duration
FROM song_records WHERE song_id IS NOT NULL
