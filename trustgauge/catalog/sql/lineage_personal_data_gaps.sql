-- uses: lineage_paths, active_datasets
WITH personal AS (SELECT dataset_name AS src FROM stage_critical_datasets WHERE contains_pii AND dataset_name <> '')
SELECT DISTINCT dataset_id, dataset_name, domain_name, contains_pii, hops, src AS nearest_source
FROM active_datasets
JOIN (
    SELECT * FROM lineage_paths SEMI JOIN personal USING (src)
    QUALIFY row_number() OVER (PARTITION BY dst ORDER BY hops, src) = 1
) ON dst = dataset_name
WHERE dataset_name NOT IN (SELECT src FROM personal)
