-- uses: stage_assets
SELECT * FROM (
    SELECT feed, ingested_at, payload, CASE
        WHEN payload IS NULL THEN 'null_payload'
        WHEN NOT json_valid(payload) THEN 'not_json'
        WHEN doc IS NULL THEN 'not_object'
        WHEN dataset_name IS NULL THEN 'no_name'
        WHEN dataset_name = '' THEN 'empty_name'
        WHEN ingested_at IS NULL THEN 'undated'
        WHEN feed = 'assets'
         AND payload IN (SELECT payload FROM stage_assets WHERE endorsed IS NULL OR lineage_present IS NULL)
        THEN 'bad_flag'
    END AS reason
    FROM feed_rows
)
WHERE reason IS NOT NULL
