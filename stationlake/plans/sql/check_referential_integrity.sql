
SELECT 'referential integrity' AS check_name, 'error' AS severity, CAST(v AS BIGINT) AS value, CAST(v AS BIGINT) = 0 AS passed
FROM (SELECT count(*) AS v FROM fact f WHERE f.city_id NOT IN (SELECT city_id FROM stations))
