, payloads_in AS (SELECT * FROM feed_payloads)
{payload_hours}
, arrived AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY city_id, observed_at ORDER BY ingested_at DESC) AS rn FROM extracted
  ) WHERE rn = 1
)
SELECT a.city_id, a.observed_at, CASE WHEN f.city_id IS NULL THEN 'added' ELSE 'replaced' END AS change,
  a.ingested_at, f.pm2_5 AS pm2_5_before, a.pm2_5 AS pm2_5_after
FROM arrived a SEMI JOIN stations s ON s.city_id = a.city_id
LEFT JOIN fact f ON f.city_id = a.city_id AND f.observed_at = a.observed_at
WHERE f.city_id IS NULL OR f.ingested_at IS NULL OR a.ingested_at > f.ingested_at
