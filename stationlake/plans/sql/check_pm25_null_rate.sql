
SELECT 'pm2_5 mostly populated' AS check_name, 'warn' AS severity, CAST(v AS BIGINT) AS value, CAST(v AS BIGINT) = 0 AS passed
FROM (SELECT CASE WHEN count(*) > 0 AND count(*) FILTER (WHERE pm2_5 IS NULL) / count(*) < 0.2 THEN 0 ELSE 1 END AS v FROM fact)
