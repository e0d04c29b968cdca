, payloads_in AS (SELECT * FROM feed_payloads)
{payload_hours}
, typed_all AS (
  SELECT city_id, observed_at, ingested_at, pm2_5, pm10, carbon_monoxide, nitrogen_dioxide,
    sulphur_dioxide, ozone, us_aqi, temperature_c, humidity_pct, wind_speed_kmh FROM typed
  UNION ALL
  SELECT city_id, observed_at, ingested_at, pm2_5, pm10, carbon_monoxide, nitrogen_dioxide,
    sulphur_dioxide, ozone, us_aqi, temperature_2m, relative_humidity_2m, wind_speed_10m
  FROM extracted
),
latest_all AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY city_id, observed_at ORDER BY ingested_at DESC NULLS LAST) AS rn
    FROM typed_all
  ) WHERE rn = 1
),
fact_all AS (SELECT l.* FROM latest_all l SEMI JOIN stations s ON s.city_id = l.city_id)
SELECT count(*) AS fact_rows, count(DISTINCT city_id) AS cities,
  min(observed_at) AS earliest_observation, max(observed_at) AS latest_observation,
  max(ingested_at) AS last_ingest_at, TIMESTAMP '2026-04-30 20:00:00' AS built_at
FROM fact_all
