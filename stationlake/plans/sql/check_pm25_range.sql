
SELECT 'pm2_5 within plausible range' AS check_name, 'error' AS severity, CAST(v AS BIGINT) AS value, CAST(v AS BIGINT) = 0 AS passed
FROM (SELECT count(*) FILTER (WHERE pm2_5 < 0 OR pm2_5 > 2000) AS v FROM fact)
