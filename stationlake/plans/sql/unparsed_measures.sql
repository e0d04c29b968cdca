, cols AS (
  SELECT 'pm10' AS column_name, pm10 AS text FROM raw_readings
  UNION ALL
  SELECT 'pm2_5' AS column_name, pm2_5 AS text FROM raw_readings
  UNION ALL
  SELECT 'carbon_monoxide' AS column_name, carbon_monoxide AS text FROM raw_readings
  UNION ALL
  SELECT 'nitrogen_dioxide' AS column_name, nitrogen_dioxide AS text FROM raw_readings
  UNION ALL
  SELECT 'sulphur_dioxide' AS column_name, sulphur_dioxide AS text FROM raw_readings
  UNION ALL
  SELECT 'ozone' AS column_name, ozone AS text FROM raw_readings
  UNION ALL
  SELECT 'us_aqi' AS column_name, us_aqi AS text FROM raw_readings
  UNION ALL
  SELECT 'temperature_2m' AS column_name, temperature_2m AS text FROM raw_readings
  UNION ALL
  SELECT 'relative_humidity_2m' AS column_name, relative_humidity_2m AS text FROM raw_readings
  UNION ALL
  SELECT 'wind_speed_10m' AS column_name, wind_speed_10m AS text FROM raw_readings
)
SELECT column_name,
  count(*) FILTER (WHERE text IS NULL) AS null_values,
  count(*) FILTER (WHERE text IS NOT NULL AND NOT (regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(text AS DOUBLE)))) AS unparsed_values,
  count(DISTINCT text) FILTER (WHERE text IS NOT NULL AND NOT (regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(text AS DOUBLE)))) AS distinct_unparsed
FROM cols GROUP BY column_name
