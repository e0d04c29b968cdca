
SELECT 'data is fresh' AS check_name, 'error' AS severity, CAST(v AS BIGINT) AS value, CAST(v AS BIGINT) = 0 AS passed
FROM (SELECT CASE WHEN max(ingested_at) > TIMESTAMP '2026-04-29 08:00:00' THEN 0 ELSE 1 END AS v FROM fact)
