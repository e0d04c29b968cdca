-- Shared common table expressions for DuckDB over the input tables
-- (views raw_readings, stations, feed_payloads). Query files continue
-- this WITH list. Clock: 2026-04-30 20:00:00 UTC; local zone Africa/Cairo.
typed AS (
  SELECT
    city_id,
    strptime(observed_at, '%Y-%m-%dT%H:%M') AS observed_at,
    strptime(regexp_replace(ingested_at, '(Z|[+-]00:?00)$', ''), '%Y-%m-%dT%H:%M:%S') AS ingested_at,
    CASE WHEN regexp_full_match(pm2_5, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(pm2_5 AS DOUBLE)) THEN TRY_CAST(pm2_5 AS DOUBLE) END AS pm2_5,
    CASE WHEN regexp_full_match(pm10, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(pm10 AS DOUBLE)) THEN TRY_CAST(pm10 AS DOUBLE) END AS pm10,
    CASE WHEN regexp_full_match(carbon_monoxide, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(carbon_monoxide AS DOUBLE)) THEN TRY_CAST(carbon_monoxide AS DOUBLE) END AS carbon_monoxide,
    CASE WHEN regexp_full_match(nitrogen_dioxide, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(nitrogen_dioxide AS DOUBLE)) THEN TRY_CAST(nitrogen_dioxide AS DOUBLE) END AS nitrogen_dioxide,
    CASE WHEN regexp_full_match(sulphur_dioxide, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(sulphur_dioxide AS DOUBLE)) THEN TRY_CAST(sulphur_dioxide AS DOUBLE) END AS sulphur_dioxide,
    CASE WHEN regexp_full_match(ozone, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(ozone AS DOUBLE)) THEN TRY_CAST(ozone AS DOUBLE) END AS ozone,
    CASE WHEN regexp_full_match(us_aqi, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(us_aqi AS DOUBLE)) THEN TRY_CAST(us_aqi AS DOUBLE) END AS us_aqi,
    CASE WHEN regexp_full_match(temperature_2m, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(temperature_2m AS DOUBLE)) THEN TRY_CAST(temperature_2m AS DOUBLE) END AS temperature_c,
    CASE WHEN regexp_full_match(relative_humidity_2m, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(relative_humidity_2m AS DOUBLE)) THEN TRY_CAST(relative_humidity_2m AS DOUBLE) END AS humidity_pct,
    CASE WHEN regexp_full_match(wind_speed_10m, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(wind_speed_10m AS DOUBLE)) THEN TRY_CAST(wind_speed_10m AS DOUBLE) END AS wind_speed_kmh
    ,pm10 AS pm10_t, pm2_5 AS pm2_5_t, carbon_monoxide AS carbon_monoxide_t,
    nitrogen_dioxide AS nitrogen_dioxide_t, sulphur_dioxide AS sulphur_dioxide_t, ozone AS ozone_t,
    us_aqi AS us_aqi_t, temperature_2m AS temperature_2m_t,
    relative_humidity_2m AS relative_humidity_2m_t, wind_speed_10m AS wind_speed_10m_t
  FROM raw_readings r
  WHERE city_id IS NOT NULL AND observed_at IS NOT NULL
),
latest AS (
  SELECT * EXCLUDE (rn, pm10_t, pm2_5_t, carbon_monoxide_t, nitrogen_dioxide_t, sulphur_dioxide_t,
    ozone_t, us_aqi_t, temperature_2m_t, relative_humidity_2m_t, wind_speed_10m_t) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY city_id, observed_at
      ORDER BY ingested_at DESC NULLS LAST, pm10_t DESC NULLS LAST, pm2_5_t DESC NULLS LAST,
        carbon_monoxide_t DESC NULLS LAST, nitrogen_dioxide_t DESC NULLS LAST,
        sulphur_dioxide_t DESC NULLS LAST, ozone_t DESC NULLS LAST, us_aqi_t DESC NULLS LAST,
        temperature_2m_t DESC NULLS LAST, relative_humidity_2m_t DESC NULLS LAST,
        wind_speed_10m_t DESC NULLS LAST
    ) AS rn
    FROM typed
  ) WHERE rn = 1
),
cities AS (
  SELECT city_id, name AS city_name, governorate, lat AS latitude, lon AS longitude,
    population, coalesce(aqi_grid, city_id) AS aqi_grid,
    CASE WHEN population >= 4000000 THEN 'mega' WHEN population >= 1000000 THEN 'large' ELSE 'mid' END AS size_band
  FROM stations
),
fact AS (
  SELECT l.city_id, l.observed_at,
    CAST(l.observed_at AS DATE) AS date_key,
    CAST(hour(l.observed_at) AS BIGINT) AS hour_of_day,
    CAST(hour(timezone('Africa/Cairo', timezone('UTC', l.observed_at))) AS BIGINT) AS hour_of_day_local,
    l.pm2_5, l.pm10, l.carbon_monoxide, l.nitrogen_dioxide, l.sulphur_dioxide, l.ozone, l.us_aqi,
    l.temperature_c, l.humidity_pct, l.wind_speed_kmh,
    CASE WHEN l.us_aqi IS NULL THEN NULL WHEN l.us_aqi <= 50 THEN 'Good'
      WHEN l.us_aqi <= 100 THEN 'Moderate' WHEN l.us_aqi <= 150 THEN 'Unhealthy for sensitive groups'
      WHEN l.us_aqi <= 200 THEN 'Unhealthy' WHEN l.us_aqi <= 300 THEN 'Very unhealthy'
      ELSE 'Hazardous' END AS aqi_category,
    l.pm2_5 > 15.0 AS exceeds_who_pm25,
    l.ingested_at
  FROM latest l JOIN stations s ON s.city_id = l.city_id
),
observed AS (
  SELECT * FROM fact WHERE observed_at <= TIMESTAMP '2026-04-30 20:00:00'
),
latest_mart AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT o.*, c.city_name, c.governorate, c.aqi_grid, c.latitude, c.longitude,
      row_number() OVER (PARTITION BY o.city_id ORDER BY o.observed_at DESC) AS rn
    FROM observed o JOIN cities c ON c.city_id = o.city_id
  ) WHERE rn = 1
)
