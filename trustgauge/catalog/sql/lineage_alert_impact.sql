-- uses: lineage_paths, stage_alerts
WITH sources AS (
    SELECT DISTINCT dataset_name AS src FROM stage_alerts
    WHERE dataset_name <> '' AND lower(severity) = 'critical' AND ingested_at >= TIMESTAMPTZ '2024-01-24 00:00:00+00'
)
SELECT dst AS dataset_name, hops, src AS nearest_source
FROM (SELECT * FROM lineage_paths SEMI JOIN sources USING (src) UNION ALL SELECT src, src, 0 FROM sources)
QUALIFY row_number() OVER (PARTITION BY dst ORDER BY hops, src) = 1
