-- uses: stage_assets
SELECT a.ingested_at, a.dataset_name, a.id AS alert_id, a.severity, c.ingested_at AS asset_seen_at, c.owner, c.steward
FROM (SELECT * FROM feed_rows WHERE feed = 'alerts' AND dataset_name IS NOT NULL AND ingested_at IS NOT NULL) a
ASOF LEFT JOIN (
    SELECT * FROM stage_assets
    WHERE ingested_at IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY dataset_name, ingested_at ORDER BY endorsed DESC, owner DESC, steward DESC)
) c ON a.dataset_name = c.dataset_name AND a.ingested_at >= c.ingested_at
