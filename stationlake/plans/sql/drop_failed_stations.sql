SELECT batch_id, city_id,
  count(*) FILTER (WHERE status = 'error') = 0 AS kept,
  CASE WHEN count(*) FILTER (WHERE status = 'error') > 0
    THEN array_to_string(list_sort(list(DISTINCT feed) FILTER (WHERE status = 'error')), ',') END AS failed_feeds
FROM feed_payloads GROUP BY batch_id, city_id
