SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_log
WHERE page = 'NextSong' AND regexp_replace(userId, '\s', '', 'g') <> ''
