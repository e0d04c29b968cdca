, known AS (SELECT t.* FROM typed t SEMI JOIN stations s ON s.city_id = t.city_id),
fc AS (
  SELECT city_id, observed_at, pm2_5 AS f_pm, ingested_at AS f_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY city_id, observed_at
      ORDER BY ingested_at DESC, pm10_t DESC NULLS LAST, pm2_5_t DESC NULLS LAST,
        carbon_monoxide_t DESC NULLS LAST, nitrogen_dioxide_t DESC NULLS LAST,
        sulphur_dioxide_t DESC NULLS LAST, ozone_t DESC NULLS LAST, us_aqi_t DESC NULLS LAST,
        temperature_2m_t DESC NULLS LAST, relative_humidity_2m_t DESC NULLS LAST,
        wind_speed_10m_t DESC NULLS LAST
    ) AS rn
    FROM known WHERE ingested_at < observed_at
  ) WHERE rn = 1
),
obs AS (
  SELECT l.* FROM latest l SEMI JOIN stations s ON s.city_id = l.city_id
  WHERE l.ingested_at >= l.observed_at
)
SELECT o.city_id, o.observed_at, fc.f_at AS forecast_ingested_at, fc.f_pm AS forecast_pm2_5,
  o.ingested_at AS observed_ingested_at, o.pm2_5 AS observed_pm2_5,
  round((o.pm2_5 - fc.f_pm) * 10000) / 10000 AS pm2_5_change
FROM obs o JOIN fc USING (city_id, observed_at)
