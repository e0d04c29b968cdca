, mart AS (
  SELECT c.city_name, c.aqi_grid, o.hour_of_day_local,
    round(CAST(sum(CAST(o.pm2_5 AS DECIMAL(18,4))) AS DOUBLE) / count(o.pm2_5) * 100) / 100 AS avg_pm2_5,
    round(CAST(sum(CAST(o.us_aqi AS DECIMAL(18,4))) AS DOUBLE) / count(o.us_aqi) * 10) / 10 AS avg_us_aqi,
    count(*) AS sample_size
  FROM observed o JOIN cities c ON c.city_id = o.city_id
  GROUP BY ALL
),
q AS (
  SELECT *,
    CASE WHEN regexp_matches(city_name, '[,"\r\n]') THEN '"' || replace(city_name, '"', '""') || '"' ELSE city_name END AS n,
    CASE WHEN regexp_matches(aqi_grid, '[,"\r\n]') THEN '"' || replace(aqi_grid, '"', '""') || '"' ELSE aqi_grid END AS g
  FROM mart
)
SELECT CAST(1 AS BIGINT) AS line_no, 'city_name,aqi_grid,hour_of_day_local,avg_pm2_5,avg_us_aqi,sample_size' AS line
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY city_name, hour_of_day_local, aqi_grid),
  concat_ws(',', coalesce(n, ''), coalesce(g, ''), CAST(hour_of_day_local AS VARCHAR),
    coalesce(CAST(avg_pm2_5 AS VARCHAR), ''), coalesce(CAST(avg_us_aqi AS VARCHAR), ''), CAST(sample_size AS VARCHAR))
FROM q
