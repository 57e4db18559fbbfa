WITH f AS (
  SELECT source_file, CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_date,
         CAST(epoch_ms(ts) AS DATE) AS event_date FROM listen_log)
SELECT source_file, file_date, count(*) AS rows,
       count(*) FILTER (WHERE file_date > event_date) AS late_rows,
       CAST(coalesce(max(CASE WHEN file_date > event_date THEN file_date - event_date END), 0) AS INTEGER) AS max_days_late
FROM f GROUP BY source_file, file_date
