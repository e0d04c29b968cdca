, early AS (
  SELECT t.* FROM typed t SEMI JOIN stations s ON s.city_id = t.city_id
  WHERE t.ingested_at IS NULL OR t.ingested_at <= TIMESTAMP '2026-02-15 12:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY city_id, observed_at
    ORDER BY ingested_at DESC NULLS LAST, pm10_t DESC NULLS LAST, pm2_5_t DESC NULLS LAST,
      carbon_monoxide_t DESC NULLS LAST, nitrogen_dioxide_t DESC NULLS LAST, sulphur_dioxide_t DESC NULLS LAST,
      ozone_t DESC NULLS LAST, us_aqi_t DESC NULLS LAST, temperature_2m_t DESC NULLS LAST,
      relative_humidity_2m_t DESC NULLS LAST, wind_speed_10m_t DESC NULLS LAST) = 1
),
a AS (
  SELECT city_id, CAST(observed_at AS DATE) AS date_key, count(*) AS hours,
    round(CAST(sum(CAST(pm2_5 AS DECIMAL(18,4))) AS DOUBLE) / count(pm2_5) * 100) / 100 AS mean
  FROM early WHERE observed_at <= TIMESTAMP '2026-02-15 12:00:00' GROUP BY ALL
),
b AS (
  SELECT city_id, date_key, count(*) AS hours,
    round(CAST(sum(CAST(pm2_5 AS DECIMAL(18,4))) AS DOUBLE) / count(pm2_5) * 100) / 100 AS mean
  FROM fact WHERE observed_at <= TIMESTAMP '2026-02-15 12:00:00' GROUP BY ALL
)
SELECT city_id, date_key, coalesce(a.hours, 0) AS hours_then, coalesce(b.hours, 0) AS hours_now,
  a.mean AS avg_pm2_5_then, b.mean AS avg_pm2_5_now
FROM a FULL JOIN b USING (city_id, date_key)
