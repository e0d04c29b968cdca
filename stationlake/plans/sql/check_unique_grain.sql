
SELECT 'grain is unique' AS check_name, 'error' AS severity, CAST(v AS BIGINT) AS value, CAST(v AS BIGINT) = 0 AS passed
FROM (SELECT count(*) AS v FROM (SELECT city_id, observed_at FROM fact GROUP BY ALL HAVING count(*) > 1))
