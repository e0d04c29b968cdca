SELECT city_id, city_name, us_aqi, CAST(floor(us_aqi + 0.5) AS BIGINT) AS aqi_rounded
FROM latest_mart WHERE us_aqi IS NOT NULL
ORDER BY us_aqi DESC, city_name, city_id
LIMIT 1
