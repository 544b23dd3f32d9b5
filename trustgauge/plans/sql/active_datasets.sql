-- uses: stage_critical_datasets
SELECT * FROM stage_critical_datasets WHERE is_active OR is_active IS NULL
