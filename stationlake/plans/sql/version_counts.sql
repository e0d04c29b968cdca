SELECT city_id, strptime(observed_at, '%Y-%m-%dT%H:%M') AS observed_at,
  count(*) AS versions, count(DISTINCT ingested_at) AS distinct_ingests
FROM raw_readings
WHERE city_id IS NOT NULL AND observed_at IS NOT NULL
GROUP BY city_id, observed_at
HAVING count(*) > 1
