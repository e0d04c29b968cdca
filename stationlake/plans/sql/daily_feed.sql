SELECT c.city_name, c.aqi_grid, strftime(o.date_key, '%Y-%m-%d') AS date_key,
  round(CAST(sum(CAST(o.pm2_5 AS DECIMAL(18,4))) AS DOUBLE) / count(o.pm2_5) * 100) / 100 AS avg_pm2_5,
  round(CAST(sum(CAST(o.us_aqi AS DECIMAL(18,4))) AS DOUBLE) / count(o.us_aqi) * 10) / 10 AS avg_us_aqi
FROM observed o JOIN cities c ON c.city_id = o.city_id
WHERE o.date_key > DATE '2026-04-16'
GROUP BY o.city_id, c.city_name, c.aqi_grid, o.date_key
