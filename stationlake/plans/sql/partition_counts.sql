, per AS (
  SELECT ingested_at, substr(observed_at, 1, 10) AS day, count(*) AS lines
  FROM raw_readings WHERE observed_at IS NOT NULL GROUP BY ALL
)
SELECT ingested_at, day, lines,
  sum(lines) OVER (PARTITION BY ingested_at) AS run_lines,
  min(day) OVER (PARTITION BY ingested_at) AS first_day,
  max(day) OVER (PARTITION BY ingested_at) AS last_day
FROM per
