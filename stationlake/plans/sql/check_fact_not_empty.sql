
SELECT 'fact table is not empty' AS check_name, 'error' AS severity, CAST(v AS BIGINT) AS value, CAST(v AS BIGINT) = 0 AS passed
FROM (SELECT CASE WHEN count(*) > 0 THEN 0 ELSE 1 END AS v FROM fact)
