-- uses: quality_360
SELECT report_date, dataset_id, dataset_name, domain_name,
       unnest(['OBS_MONITOR_COVERAGE', 'OBS_ALERT_HEALTH', 'GOV_ENDORSEMENT', 'GOV_OWNERSHIP', 'GOV_LINEAGE'])
           AS metric_id,
       unnest(['monitor_coverage', 'alert_health', 'endorsed', 'owner_steward_completeness', 'lineage_coverage'])
           AS metric_name,
       20::DOUBLE AS weight,
       unnest([
           100 * sign(monitor_count),
           [100, 85, 85, 85, 60][least(alert_count_7d, 4) + 1],
           40 + 60 * endorsed::INT,
           [30, 70, 100][list_count([owner, steward]) + 1],
           50 + 50 * lineage_present::INT
       ])::DOUBLE AS metric_score
FROM quality_360
