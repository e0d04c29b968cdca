, numbers AS (
  SELECT r.*, s.city_id IS NOT NULL AS registered,
    CASE WHEN regexp_full_match(r.pm2_5, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(r.pm2_5 AS DOUBLE)) THEN TRY_CAST(r.pm2_5 AS DOUBLE) END AS pm,
    CASE WHEN regexp_full_match(r.temperature_2m, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(r.temperature_2m AS DOUBLE)) THEN TRY_CAST(r.temperature_2m AS DOUBLE) END AS temperature
  FROM raw_readings r LEFT JOIN stations s ON s.city_id = r.city_id
),
judged AS (
  SELECT *,
    concat_ws(', ',
      CASE WHEN city_id IS NULL OR observed_at IS NULL THEN 'no null keys' END,
      CASE WHEN city_id IS NOT NULL AND NOT registered THEN 'referential integrity' END,
      CASE WHEN pm < 0 OR pm > 2000 THEN 'pm2_5 within plausible range' END,
      CASE WHEN temperature < -20 OR temperature > 60 THEN 'temperature within plausible range' END) AS reasons,
    concat_ws('; ',
      CASE WHEN city_id IS NULL OR observed_at IS NULL THEN 'readings belong to no station or hour' END,
      CASE WHEN city_id IS NOT NULL AND NOT registered THEN 'readings of stations missing from the registry' END,
      CASE WHEN pm < 0 OR pm > 2000 THEN 'values outside 0 to 2000 point to a broken sensor or a changed unit' END,
      CASE WHEN temperature < -20 OR temperature > 60 THEN 'values outside -20 to 60 point to a broken sensor or a changed unit' END) AS note
  FROM numbers
)
SELECT city_id, observed_at, ingested_at, pm2_5, temperature_2m, source_file, reasons, note
FROM judged WHERE reasons <> ''
