SELECT city_id, city_name, governorate, aqi_grid, latitude, longitude, observed_at,
  pm2_5, pm10, us_aqi, aqi_category, temperature_c, humidity_pct, wind_speed_kmh
FROM latest_mart
