WITH d AS (SELECT DISTINCT * FROM listen_log),
u AS (SELECT *, CASE WHEN regexp_replace(userId, '\s', '', 'g') <> '' THEN TRY_CAST(userId AS INTEGER) END AS uid FROM d)
SELECT sessionId AS session_id,
       CASE WHEN min(uid) = max(uid) THEN min(uid) END AS user_id,
       count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN struct_pack(s := song, a := artist) END) AS distinct_songs,
       epoch_ms(min(ts)) AS started_at, epoch_ms(max(ts)) AS ended_at,
       coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0.0) AS seconds_played
FROM u GROUP BY sessionId
