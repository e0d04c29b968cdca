, grid AS (
  SELECT city_id, coalesce(nullif(aqi_grid, ''), city_id) AS cell, coalesce(population, 0) AS population FROM stations
),
bad AS (
  SELECT cell, observed_at, max(us_aqi) AS aqi
  FROM observed JOIN grid USING (city_id)
  GROUP BY ALL HAVING max(us_aqi) > 150
),
islands AS (
  SELECT *, observed_at - to_hours(row_number() OVER (PARTITION BY cell ORDER BY observed_at)) AS island FROM bad
)
SELECT cell, min(observed_at) AS started_at, count(*) AS hours, max(aqi) AS peak_us_aqi,
  (SELECT CAST(sum(population) AS BIGINT) FROM grid g WHERE g.cell = i.cell) AS people
FROM islands i GROUP BY cell, island
