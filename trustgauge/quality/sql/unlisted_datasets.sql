-- uses: feed_rows, stage_critical_datasets
SELECT dataset_name, count(*) FILTER (feed = 'monitors') AS monitor_count,
       count(*) FILTER (feed = 'alerts' AND ingested_at >= TIMESTAMPTZ '2024-01-24 00:00:00+00') AS alert_count_7d,
       count(*) FILTER (feed = 'assets') AS asset_count, max(ingested_at) AS last_seen
FROM feed_rows
ANTI JOIN stage_critical_datasets USING (dataset_name)
WHERE dataset_name <> ''
GROUP BY 1
