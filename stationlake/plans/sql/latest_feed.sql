SELECT city_id, city_name, aqi_grid, observed_at, us_aqi,
  row_number() OVER (ORDER BY us_aqi DESC NULLS LAST, city_name ASC, city_id ASC) AS position
FROM latest_mart
