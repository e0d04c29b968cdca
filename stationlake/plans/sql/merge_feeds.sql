, payloads_in AS (SELECT * FROM feed_payloads)
{payload_hours}
SELECT batch_id, city_id, observed_at, pm2_5, us_aqi, temperature_2m, relative_humidity_2m,
  wind_speed_10m, has_weather
FROM merged
