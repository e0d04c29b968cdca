, feed AS (
  SELECT c.city_name, c.aqi_grid, strftime(o.date_key, '%Y-%m-%d') AS date_key,
    round(CAST(sum(CAST(o.pm2_5 AS DECIMAL(18,4))) AS DOUBLE) / count(o.pm2_5) * 100) / 100 AS avg_pm2_5
  FROM observed o JOIN cities c ON c.city_id = o.city_id
  WHERE o.date_key > DATE '2026-04-16'
  GROUP BY o.city_id, c.city_name, c.aqi_grid, o.date_key
),
rows_ AS (SELECT *, coalesce(nullif(aqi_grid, ''), city_name) AS cell FROM feed),
rep AS (
  SELECT cell, date_key, avg_pm2_5 FROM (
    SELECT cell, date_key, avg_pm2_5,
      row_number() OVER (PARTITION BY cell, date_key ORDER BY city_name) AS rn
    FROM rows_) WHERE rn = 1
),
grid AS (SELECT * FROM (SELECT DISTINCT cell FROM rows_), (SELECT DISTINCT date_key FROM rows_))
SELECT g.cell, g.date_key, r.avg_pm2_5 FROM grid g LEFT JOIN rep r USING (cell, date_key)
