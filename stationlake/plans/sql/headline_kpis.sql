, per_cell AS (
  SELECT CASE WHEN aqi_grid <> '' THEN aqi_grid ELSE city_id END AS cell, min(us_aqi) AS v
  FROM latest_mart WHERE us_aqi IS NOT NULL GROUP BY 1
),
worst AS (
  SELECT city_name, us_aqi FROM latest_mart WHERE us_aqi IS NOT NULL
  ORDER BY us_aqi DESC, city_name, city_id LIMIT 1
)
SELECT (SELECT count(*) FROM fact) AS fact_rows,
  (SELECT count(DISTINCT city_id) FROM fact) AS stations,
  (SELECT city_name FROM worst) AS worst_city_name,
  (SELECT CAST(floor(us_aqi + 0.5) AS BIGINT) FROM worst) AS worst_aqi,
  (SELECT CAST(floor(avg(v) + 0.5) AS BIGINT) FROM per_cell) AS mean_aqi,
  (SELECT count(*) FROM per_cell) AS cells
