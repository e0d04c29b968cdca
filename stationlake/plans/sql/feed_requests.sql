, feeds(feed, variables) AS (VALUES
  ('air', 'pm10,pm2_5,carbon_monoxide,nitrogen_dioxide,sulphur_dioxide,ozone,us_aqi'),
  ('weather', 'temperature_2m,relative_humidity_2m,wind_speed_10m'))
SELECT s.city_id, f.feed, s.lat AS latitude, s.lon AS longitude, CAST(2 AS INTEGER) AS past_days,
  CAST(1 AS INTEGER) AS forecast_days, f.variables, 'UTC' AS timezone
FROM stations s, feeds f
