SELECT o.city_id, c.city_name, c.governorate, c.aqi_grid, o.date_key,
  count(*) AS hours_observed,
  round(CAST(sum(CAST(o.pm2_5 AS DECIMAL(18,4))) AS DOUBLE) / count(o.pm2_5) * 100) / 100 AS avg_pm2_5,
  round(max(o.pm2_5) * 100) / 100 AS max_pm2_5,
  round(CAST(sum(CAST(o.pm10 AS DECIMAL(18,4))) AS DOUBLE) / count(o.pm10) * 100) / 100 AS avg_pm10,
  round(CAST(sum(CAST(o.us_aqi AS DECIMAL(18,4))) AS DOUBLE) / count(o.us_aqi) * 10) / 10 AS avg_us_aqi,
  round(max(o.us_aqi) * 10) / 10 AS max_us_aqi,
  round(CAST(sum(CAST(o.temperature_c AS DECIMAL(18,4))) AS DOUBLE) / count(o.temperature_c) * 10) / 10 AS avg_temp_c,
  round(CAST(sum(CAST(o.wind_speed_kmh AS DECIMAL(18,4))) AS DOUBLE) / count(o.wind_speed_kmh) * 10) / 10 AS avg_wind_kmh,
  CAST(count(*) FILTER (WHERE o.exceeds_who_pm25) AS BIGINT) AS hours_above_who
FROM observed o JOIN cities c ON c.city_id = o.city_id
GROUP BY ALL
