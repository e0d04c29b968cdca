, span AS (SELECT min(CAST(observed_at AS DATE)) AS lo, max(CAST(observed_at AS DATE)) AS hi FROM latest)
SELECT 'stg_readings' AS table_name, (SELECT count(*) FROM latest) AS row_count
UNION ALL SELECT 'dim_city', (SELECT count(*) FROM stations)
UNION ALL SELECT 'dim_date', (SELECT CAST(hi - lo AS BIGINT) + 1 FROM span)
UNION ALL SELECT 'fact_hourly_air_quality', (SELECT count(*) FROM fact)
UNION ALL SELECT 'mart_daily_city', (SELECT count(*) FROM (SELECT DISTINCT city_id, date_key FROM observed))
UNION ALL SELECT 'mart_latest_city', (SELECT count(DISTINCT city_id) FROM observed)
UNION ALL SELECT 'mart_hourly_profile', (SELECT count(*) FROM (SELECT DISTINCT c.city_name, c.aqi_grid, o.hour_of_day_local FROM observed o JOIN cities c USING (city_id)))
UNION ALL SELECT 'mart_warehouse_health', 1
