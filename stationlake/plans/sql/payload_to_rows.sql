, payloads_in AS (SELECT * FROM feed_payloads)
{payload_hours}
SELECT h.request_id, strptime(h.time_text, '%Y-%m-%dT%H:%M') AS observed_at, v.variable,
  TRY_CAST(json_extract_string(h.h, '$.' || v.variable || '[' || h.pos || ']') AS DOUBLE) AS value
FROM hours h, unnest(string_split(h.variables, ',')) AS v(variable)
