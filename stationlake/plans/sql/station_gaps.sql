, hrs AS (
  SELECT DISTINCT city_id, CAST(epoch(observed_at) / 3600 AS BIGINT) AS h FROM observed
),
runs AS (
  SELECT city_id, h, lead(h) OVER (PARTITION BY city_id ORDER BY h) AS nxt FROM hrs
)
SELECT city_id,
  TIMESTAMP '1970-01-01 00:00:00' + to_hours(h + 1) AS gap_start,
  TIMESTAMP '1970-01-01 00:00:00' + to_hours(nxt - 1) AS gap_end,
  nxt - h - 1 AS missing_hours
FROM runs WHERE nxt > h + 1
