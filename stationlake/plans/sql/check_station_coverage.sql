
SELECT 'all cities reporting' AS check_name, 'warn' AS severity, CAST(v AS BIGINT) AS value, CAST(v AS BIGINT) = 0 AS passed
FROM (SELECT CASE WHEN count(DISTINCT city_id) FILTER (WHERE observed_at > TIMESTAMP '2026-04-28 20:00:00') >= 6 THEN 0 ELSE 1 END AS v FROM fact)
