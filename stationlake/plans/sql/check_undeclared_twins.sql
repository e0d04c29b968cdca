, fc AS (SELECT f.city_id, c.aqi_grid AS cell, f.observed_at, f.pm2_5, f.us_aqi FROM fact f JOIN cities c USING (city_id))
SELECT 'no undeclared duplicate grid cells' AS check_name, 'warn' AS severity, CAST(v AS BIGINT) AS value, CAST(v AS BIGINT) = 0 AS passed
FROM (SELECT count(*) AS v FROM (SELECT a.city_id, b.city_id FROM fc a JOIN fc b ON a.observed_at = b.observed_at AND a.city_id < b.city_id AND a.cell <> b.cell GROUP BY 1, 2 HAVING bool_and(a.pm2_5 IS NOT DISTINCT FROM b.pm2_5 AND a.us_aqi IS NOT DISTINCT FROM b.us_aqi)))
