-- Payload parsing shared by the ingest statements (continues the WITH list).
, ok AS (
  SELECT request_id, batch_id, ingested_at AS stamp, city_id, feed, variables,
    json_extract(body, '$.hourly') AS h
  FROM payloads_in WHERE status = 'ok'
),
positions AS (
  SELECT ok.*, p.pos, json_extract_string(h, '$.time[' || p.pos || ']') AS time_text
  FROM ok, unnest(range(CAST(coalesce(json_array_length(h, '$.time'), 0) AS BIGINT))) AS p(pos)
),
hours AS (
  SELECT * FROM (
    SELECT *, max(pos) OVER (PARTITION BY request_id, time_text) AS last_pos FROM positions
    WHERE time_text IS NOT NULL
  ) WHERE pos = last_pos
),
wide AS (
  SELECT request_id, batch_id, stamp, city_id, feed, time_text,
    strptime(time_text, '%Y-%m-%dT%H:%M') AS observed_at,
    CASE WHEN list_contains(string_split(variables, ','), 'pm10') THEN TRY_CAST(json_extract_string(h, '$.pm10[' || pos || ']') AS DOUBLE) END AS pm10,
    CASE WHEN list_contains(string_split(variables, ','), 'pm2_5') THEN TRY_CAST(json_extract_string(h, '$.pm2_5[' || pos || ']') AS DOUBLE) END AS pm2_5,
    CASE WHEN list_contains(string_split(variables, ','), 'carbon_monoxide') THEN TRY_CAST(json_extract_string(h, '$.carbon_monoxide[' || pos || ']') AS DOUBLE) END AS carbon_monoxide,
    CASE WHEN list_contains(string_split(variables, ','), 'nitrogen_dioxide') THEN TRY_CAST(json_extract_string(h, '$.nitrogen_dioxide[' || pos || ']') AS DOUBLE) END AS nitrogen_dioxide,
    CASE WHEN list_contains(string_split(variables, ','), 'sulphur_dioxide') THEN TRY_CAST(json_extract_string(h, '$.sulphur_dioxide[' || pos || ']') AS DOUBLE) END AS sulphur_dioxide,
    CASE WHEN list_contains(string_split(variables, ','), 'ozone') THEN TRY_CAST(json_extract_string(h, '$.ozone[' || pos || ']') AS DOUBLE) END AS ozone,
    CASE WHEN list_contains(string_split(variables, ','), 'us_aqi') THEN TRY_CAST(json_extract_string(h, '$.us_aqi[' || pos || ']') AS DOUBLE) END AS us_aqi,
    CASE WHEN list_contains(string_split(variables, ','), 'temperature_2m') THEN TRY_CAST(json_extract_string(h, '$.temperature_2m[' || pos || ']') AS DOUBLE) END AS temperature_2m,
    CASE WHEN list_contains(string_split(variables, ','), 'relative_humidity_2m') THEN TRY_CAST(json_extract_string(h, '$.relative_humidity_2m[' || pos || ']') AS DOUBLE) END AS relative_humidity_2m,
    CASE WHEN list_contains(string_split(variables, ','), 'wind_speed_10m') THEN TRY_CAST(json_extract_string(h, '$.wind_speed_10m[' || pos || ']') AS DOUBLE) END AS wind_speed_10m
  FROM hours
),
merged AS (
  SELECT a.batch_id, a.city_id, a.observed_at, a.time_text, a.stamp,
    a.pm10, a.pm2_5, a.carbon_monoxide, a.nitrogen_dioxide, a.sulphur_dioxide, a.ozone, a.us_aqi,
    w.temperature_2m, w.relative_humidity_2m, w.wind_speed_10m, w.request_id IS NOT NULL AS has_weather
  FROM (SELECT * FROM wide WHERE feed = 'air') a
  LEFT JOIN (SELECT * FROM wide WHERE feed = 'weather') w
    ON w.batch_id = a.batch_id AND w.city_id = a.city_id AND w.observed_at = a.observed_at
),
kept AS (
  SELECT batch_id, city_id FROM payloads_in GROUP BY ALL
  HAVING count(*) FILTER (WHERE status = 'error') = 0
),
extracted AS (
  SELECT substr(m.time_text, 1, 10) AS day, m.batch_id, m.city_id, m.observed_at, m.stamp AS ingested_at,
    m.pm10, m.pm2_5, m.carbon_monoxide, m.nitrogen_dioxide, m.sulphur_dioxide, m.ozone, m.us_aqi,
    m.temperature_2m, m.relative_humidity_2m, m.wind_speed_10m
  FROM merged m SEMI JOIN kept k ON k.batch_id = m.batch_id AND k.city_id = m.city_id
)
