, per_cell AS (
  SELECT CASE WHEN aqi_grid <> '' THEN aqi_grid ELSE city_id END AS cell, min(us_aqi) AS v
  FROM latest_mart WHERE us_aqi IS NOT NULL GROUP BY 1
)
SELECT avg(v) AS mean_aqi, count(*) AS cells FROM per_cell
