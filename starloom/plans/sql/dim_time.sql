WITH t AS (SELECT DISTINCT epoch_ms((ts // 1000) * 1000) AS start_time FROM listen_log WHERE ts IS NOT NULL)
SELECT start_time,
       CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM t
