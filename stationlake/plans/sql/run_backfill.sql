, payloads_in AS (SELECT * FROM feed_payloads WHERE past_days = 30)
{payload_hours}
, typed_all AS (
  SELECT city_id, observed_at, ingested_at, pm2_5, pm10, carbon_monoxide, nitrogen_dioxide,
    sulphur_dioxide, ozone, us_aqi, temperature_c, humidity_pct, wind_speed_kmh, false AS from_backfill FROM typed
  UNION ALL
  SELECT city_id, observed_at, ingested_at, pm2_5, pm10, carbon_monoxide, nitrogen_dioxide,
    sulphur_dioxide, ozone, us_aqi, temperature_2m, relative_humidity_2m, wind_speed_10m, true
  FROM extracted
),
latest_all AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY city_id, observed_at ORDER BY ingested_at DESC NULLS LAST, from_backfill DESC) AS rn
    FROM typed_all
  ) WHERE rn = 1
)
SELECT city_id, observed_at, ingested_at, pm2_5, us_aqi FROM latest_all WHERE from_backfill
