
SELECT 'no null keys' AS check_name, 'error' AS severity, CAST(v AS BIGINT) AS value, CAST(v AS BIGINT) = 0 AS passed
FROM (SELECT count(*) FILTER (WHERE city_id IS NULL OR observed_at IS NULL) AS v FROM fact)
