SELECT city_id, observed_at, ingested_at, pm10, pm2_5, carbon_monoxide, nitrogen_dioxide,
  sulphur_dioxide, ozone, us_aqi, temperature_2m, relative_humidity_2m, wind_speed_10m, source_file
FROM raw_readings
