-- uses: load_baseline_statuses, load_evidence_statuses, parse_status_overrides, check_results, collect_readiness, seed_config_defaults
WITH stored(table_name, env, stamped_at) AS (
    SELECT 'check_definitions', NULL::VARCHAR, NULL::TIMESTAMPTZ FROM check_definitions
    UNION ALL SELECT 'check_statuses', env, updated_at FROM check_statuses
    UNION ALL SELECT 'check_statuses', env, updated_at FROM load_baseline_statuses
    UNION ALL SELECT 'check_statuses', env, updated_at FROM load_evidence_statuses WHERE written
    UNION ALL SELECT 'check_statuses', env, updated_at FROM parse_status_overrides
    UNION ALL SELECT 'maturity_config', env, updated_at FROM seed_config_defaults WHERE store = 'existing'
    UNION ALL SELECT 'scorecard_results', env, collected_at FROM accepted_evaluations
    UNION ALL SELECT 'scorecard_check_results', env, collected_at FROM check_results
    UNION ALL SELECT 'readiness_snapshots', env, collected_at FROM readiness_snapshots
    UNION ALL SELECT 'readiness_snapshots', env, collected_at FROM collect_readiness
    UNION ALL SELECT 'bundle_deployments', env, collected_at FROM collect_readiness
), published(table_name, partitioned) AS (
    VALUES ('check_definitions', false), ('check_statuses', false), ('maturity_config', false),
           ('scorecard_results', true), ('scorecard_check_results', true), ('readiness_snapshots', true),
           ('bundle_deployments', true)
)
SELECT table_name, nullif(env, '') AS env, count(stored.table_name) AS row_count, max(stamped_at) AS newest_at,
       'orc' AS table_format, partitioned
FROM published LEFT JOIN stored USING (table_name)
GROUP BY ALL
