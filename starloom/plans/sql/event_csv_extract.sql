SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song, userId
FROM listen_log WHERE artist IS NOT NULL AND artist <> ''
