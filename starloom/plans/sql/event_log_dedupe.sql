SELECT ts, sessionId AS session_id, itemInSession AS item_in_session, userId AS user_id, page, song, artist,
       min(source_file) AS first_file, count(*) AS copies
FROM listen_log
GROUP BY artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
         registration, sessionId, song, status, ts, userAgent, userId
