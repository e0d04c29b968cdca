, moments AS (
  SELECT unnest(range(TIMESTAMP '2025-10-22 00:30:00', TIMESTAMP '2026-04-30 18:30:01', INTERVAL 6 HOUR)) AS checked_at
),
known AS (
  SELECT city_id, observed_at, ingested_at,
    coalesce(pm2_5 < 0 OR pm2_5 > 2000, false) AS pm_out,
    coalesce(temperature_c < -20 OR temperature_c > 60, false) AS temperature_out
  FROM typed SEMI JOIN stations USING (city_id)
),
ranked AS (
  SELECT * FROM known
  QUALIFY row_number() OVER (PARTITION BY city_id, observed_at, ingested_at ORDER BY pm_out DESC, temperature_out DESC) = 1
),
spans AS (
  SELECT *, lead(ingested_at) OVER (PARTITION BY city_id, observed_at ORDER BY ingested_at NULLS FIRST) AS replaced_at
  FROM ranked
),
totals AS (
  SELECT m.checked_at, count(s.city_id) AS fact_rows,
    count(*) FILTER (WHERE s.pm_out) AS pm2_5_out_of_range,
    count(*) FILTER (WHERE s.temperature_out) AS temperature_out_of_range,
    max(s.ingested_at) AS last_ingest_at
  FROM moments m LEFT JOIN spans s
    ON (s.ingested_at IS NULL OR s.ingested_at <= m.checked_at) AND (s.replaced_at IS NULL OR s.replaced_at > m.checked_at)
  GROUP BY ALL
),
verdicts AS (
  SELECT *, last_ingest_at IS NULL OR last_ingest_at <= checked_at - INTERVAL 36 HOUR AS stale FROM totals
)
SELECT checked_at, fact_rows, pm2_5_out_of_range, temperature_out_of_range, last_ingest_at,
  nullif(concat_ws(', ',
    CASE WHEN fact_rows = 0 THEN 'fact table is not empty' END,
    CASE WHEN pm2_5_out_of_range > 0 THEN 'pm2_5 within plausible range' END,
    CASE WHEN temperature_out_of_range > 0 THEN 'temperature within plausible range' END,
    CASE WHEN stale THEN 'data is fresh' END), '') AS failed_checks,
  coalesce('publishing was blocked: ' || nullif(concat_ws('; ',
    CASE WHEN fact_rows = 0 THEN 'nothing was ingested or every reading was dropped' END,
    CASE WHEN pm2_5_out_of_range > 0 THEN 'values outside 0 to 2000 point to a broken sensor or a changed unit' END,
    CASE WHEN temperature_out_of_range > 0 THEN 'values outside -20 to 60 point to a broken sensor or a changed unit' END,
    CASE WHEN stale THEN 'ingestion has stopped' END), ''), 'publishing went ahead') AS note
FROM verdicts
