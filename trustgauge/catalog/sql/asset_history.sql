-- uses: stage_assets
WITH instants AS (
    SELECT *, [endorsed::VARCHAR, owner, steward, lineage_present::VARCHAR] AS facts
    FROM stage_assets
    WHERE dataset_name IS NOT NULL AND ingested_at IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY dataset_name, ingested_at ORDER BY endorsed DESC, owner DESC, steward DESC, lineage_present DESC)
), changes AS (
    SELECT * FROM instants
    QUALIFY facts IS DISTINCT FROM lag(facts) OVER (PARTITION BY dataset_name ORDER BY ingested_at)
)
SELECT dataset_name, (row_number() OVER in_time)::INT AS version_no, ingested_at AS valid_from,
       lead(ingested_at) OVER in_time AS valid_to, endorsed, owner, steward, lineage_present
FROM changes
WINDOW in_time AS (PARTITION BY dataset_name ORDER BY ingested_at)
