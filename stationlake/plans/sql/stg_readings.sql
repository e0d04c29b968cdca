SELECT city_id, observed_at, ingested_at, pm2_5, pm10, carbon_monoxide, nitrogen_dioxide,
  sulphur_dioxide, ozone, us_aqi, temperature_c, humidity_pct, wind_speed_kmh
FROM latest
