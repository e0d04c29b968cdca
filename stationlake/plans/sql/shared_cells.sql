, lc AS (SELECT city_id, CASE WHEN aqi_grid <> '' THEN aqi_grid ELSE city_id END AS cell FROM latest_mart)
SELECT city_id, cell, count(*) OVER (PARTITION BY cell) AS stations_in_cell,
  count(*) OVER (PARTITION BY cell) > 1 AS shared
FROM lc
