, keys AS (
  SELECT DISTINCT city_id, strptime(observed_at, '%Y-%m-%dT%H:%M') AS observed_at
  FROM raw_readings
  WHERE city_id IS NOT NULL AND observed_at IS NOT NULL
    AND city_id NOT IN (SELECT city_id FROM stations)
)
SELECT city_id, count(*) AS hours, min(observed_at) AS first_observed, max(observed_at) AS last_observed
FROM keys GROUP BY city_id
