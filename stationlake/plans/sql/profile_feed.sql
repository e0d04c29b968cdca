SELECT c.city_name, c.aqi_grid, o.hour_of_day_local, round(CAST(sum(CAST(o.pm2_5 AS DECIMAL(18,4))) AS DOUBLE) / count(o.pm2_5) * 100) / 100 AS avg_pm2_5
FROM observed o JOIN cities c ON c.city_id = o.city_id
GROUP BY ALL
