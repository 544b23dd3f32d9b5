-- uses: latest_assets
SELECT counts.*, ingested_at AS asset_seen_at, endorsed, owner, steward, lineage_present
FROM (
    SELECT dataset_name, count(*) FILTER (feed = 'monitors') AS monitor_count,
           count(*) FILTER (feed = 'alerts') AS alert_count, max(ingested_at) FILTER (feed = 'alerts') AS last_alert_at
    FROM feed_rows WHERE dataset_name IS NOT NULL GROUP BY 1
) counts
LEFT JOIN latest_assets USING (dataset_name)
