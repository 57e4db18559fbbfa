SELECT 'usage_estimates.low_est' AS table_name, 'type_decimal' AS check_name, count(*) AS violations, count(*) = 0 AS passed
FROM usage_estimates
WHERE regexp_replace(low_est, '\s', '', 'g') <> '' AND TRY_CAST(trim(low_est) AS DECIMAL(18,5)) IS NULL
UNION ALL
SELECT 'usage_estimates.high_est', 'type_decimal', count(*), count(*) = 0
FROM usage_estimates
WHERE regexp_replace(high_est, '\s', '', 'g') <> '' AND TRY_CAST(trim(high_est) AS DECIMAL(18,5)) IS NULL
