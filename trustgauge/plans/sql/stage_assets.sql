-- uses: feed_rows
SELECT ingested_at, dataset_name,
       TRY_CAST(trim(endorsement, E' \t\n\r\f' || chr(11)) AS BOOLEAN) AS endorsed,
       coalesce(doc ->> 'owner', doc ->> 'owner_name') AS owner,
       coalesce(doc ->> 'steward', doc ->> 'steward_name') AS steward,
       TRY_CAST(trim(lineage, E' \t\n\r\f' || chr(11)) AS BOOLEAN) AS lineage_present,
       payload
FROM (
    SELECT *, coalesce(doc ->> 'endorsed', doc ->> 'endorsed_flag', 'no') AS endorsement,
              coalesce(doc ->> 'lineage_present', doc ->> 'has_lineage', 'no') AS lineage
    FROM feed_rows
    WHERE feed = 'assets' AND payload IS NOT NULL
)
