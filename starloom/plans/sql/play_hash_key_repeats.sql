SELECT md5(CAST(sessionId AS VARCHAR) || strftime(epoch_ms((ts // 1000) * 1000), '%Y-%m-%d %H:%M:%S')) AS playid,
       count(*) AS occurrences
FROM listen_log WHERE page = 'NextSong'
GROUP BY 1 HAVING count(*) > 1
