-- uses: feed_rows
SELECT dataset_name, count(*) FILTER (feed = 'monitors') AS monitor_count,
       count(*) FILTER (feed = 'alerts' AND ingested_at >= TIMESTAMPTZ '2024-01-24 00:00:00+00') AS alert_count_7d
FROM feed_rows
WHERE dataset_name IS NOT NULL
GROUP BY 1
HAVING monitor_count + alert_count_7d > 0
