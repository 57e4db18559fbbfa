SELECT CAST(epoch_ms(ts) AS DATE) AS day, level, count(*) AS plays,
       count(DISTINCT CASE WHEN regexp_replace(userId, '\s', '', 'g') <> '' THEN userId END) AS listeners,
       sum(length) / 60.0 AS minutes
FROM listen_log WHERE page = 'NextSong' GROUP BY 1, 2
