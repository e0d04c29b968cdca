
SELECT 'latest readings are observations, not forecasts' AS check_name, 'error' AS severity, CAST(v AS BIGINT) AS value, CAST(v AS BIGINT) = 0 AS passed
FROM (SELECT count(*) FILTER (WHERE observed_at > TIMESTAMP '2026-04-30 20:00:00') AS v FROM latest_mart)
