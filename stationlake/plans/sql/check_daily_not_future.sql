
SELECT 'daily averages exclude forecast hours' AS check_name, 'error' AS severity, CAST(v AS BIGINT) AS value, CAST(v AS BIGINT) = 0 AS passed
FROM (SELECT count(*) FILTER (WHERE date_key > DATE '2026-04-30') AS v FROM (SELECT DISTINCT city_id, date_key FROM observed))
