, members AS (
  SELECT aqi_grid AS cell, city_name AS name FROM latest_mart WHERE aqi_grid <> ''
  UNION ALL SELECT city_id, city_name FROM latest_mart WHERE aqi_grid = ''
  UNION ALL SELECT city_name, city_name FROM latest_mart WHERE aqi_grid = ''
)
SELECT cell, array_to_string(list_sort(list(DISTINCT name)), ' / ') AS label
FROM members GROUP BY cell
