, payloads_in AS (SELECT * FROM feed_payloads)
{payload_hours}
, wanted AS (
  SELECT s.city_id, h.observed_at FROM stations s,
    (SELECT unnest(range(TIMESTAMP '2026-01-28 00:00:00', TIMESTAMP '2026-04-30 20:00:01', INTERVAL 1 HOUR)) AS observed_at) h
),
missing AS (SELECT * FROM wanted ANTI JOIN typed USING (city_id, observed_at)),
open_hours AS (SELECT * FROM missing ANTI JOIN extracted USING (city_id, observed_at)),
m AS (SELECT city_id, count(*) AS n FROM missing GROUP BY ALL),
r AS (SELECT city_id, count(*) AS n, min(observed_at) AS first_remaining FROM open_hours GROUP BY ALL)
SELECT s.city_id, coalesce(m.n, 0) AS missing_hours, coalesce(m.n, 0) - coalesce(r.n, 0) AS repaired_hours,
  coalesce(r.n, 0) AS remaining_hours, r.first_remaining,
  CAST(DATE '2026-04-30' - CAST(r.first_remaining AS DATE) AS INTEGER) AS past_days
FROM stations s LEFT JOIN m USING (city_id) LEFT JOIN r USING (city_id)
