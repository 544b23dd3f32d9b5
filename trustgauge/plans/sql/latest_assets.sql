-- uses: stage_assets
SELECT dataset_name, ingested_at, endorsed, owner, steward, lineage_present
FROM stage_assets
WHERE dataset_name IS NOT NULL AND ingested_at IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY dataset_name
    ORDER BY ingested_at DESC, endorsed DESC, owner DESC, steward DESC, lineage_present DESC)
