, payloads_in AS (SELECT * FROM feed_payloads)
{payload_hours}
SELECT * FROM extracted
