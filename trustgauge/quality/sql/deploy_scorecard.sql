-- uses: proposed_inventory
WITH active AS (SELECT * FROM proposed_inventory WHERE is_active IS NOT FALSE)
SELECT 'stage_monitors' AS view_name, count(payload) AS row_count FROM monitor_payloads
UNION ALL SELECT 'stage_alerts', count(payload) FROM alert_payloads
UNION ALL SELECT 'stage_assets', count(payload) FROM asset_payloads
UNION ALL SELECT 'stage_metric_definitions', count(*) FROM proposed_definitions WHERE kind = 'metrics'
UNION ALL SELECT 'stage_critical_datasets', count(*) FROM proposed_inventory
UNION ALL SELECT 'quality_360', count(*) FROM active
UNION ALL SELECT 'metric_scores', 5 * count(*) FROM active
UNION ALL SELECT 'dataset_scores', count(*) FROM (SELECT DISTINCT dataset_id, dataset_name, domain_name FROM active)
UNION ALL SELECT 'domain_scores', count(*) FROM (SELECT DISTINCT domain_name FROM active)
