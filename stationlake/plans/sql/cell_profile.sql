, feed AS (
  SELECT c.city_name, c.aqi_grid, o.hour_of_day_local, round(CAST(sum(CAST(o.pm2_5 AS DECIMAL(18,4))) AS DOUBLE) / count(o.pm2_5) * 100) / 100 AS avg_pm2_5
  FROM observed o JOIN cities c ON c.city_id = o.city_id
  GROUP BY ALL
),
rows_ AS (SELECT *, coalesce(nullif(aqi_grid, ''), city_name) AS cell FROM feed),
rep AS (
  SELECT cell, hour_of_day_local, avg_pm2_5 FROM (
    SELECT cell, hour_of_day_local, avg_pm2_5,
      row_number() OVER (PARTITION BY cell, hour_of_day_local ORDER BY city_name) AS rn
    FROM rows_) WHERE rn = 1
),
grid AS (SELECT * FROM (SELECT DISTINCT cell FROM rows_), (SELECT CAST(range AS BIGINT) AS hour_of_day_local FROM range(24)))
SELECT g.cell, g.hour_of_day_local, r.avg_pm2_5 FROM grid g LEFT JOIN rep r USING (cell, hour_of_day_local)
