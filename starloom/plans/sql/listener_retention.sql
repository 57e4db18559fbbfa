WITH a AS (
  SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week
  FROM listen_log WHERE page = 'NextSong' AND regexp_replace(userId, '\s', '', 'g') <> ''),
c AS (SELECT user_id, min(week) AS cohort_week FROM a GROUP BY 1),
n AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_after, count(*) AS listeners, cohort_size
FROM a JOIN c USING (user_id) JOIN n USING (cohort_week) GROUP BY ALL
