-- uses: dataset_scores
WITH days AS (
    SELECT dataset_id, dataset_name, domain_name, DATE '2024-01-02' + unnest(range(30))::INT AS report_date
    FROM dataset_scores
), moments AS (
    SELECT *, report_date::TIMESTAMP AT TIME ZONE 'UTC' AS moment FROM days
), known AS (
    SELECT d.*, c.endorsed, c.owner, c.steward, c.lineage_present,
           (SELECT count(*) FROM stage_monitors m
            WHERE m.dataset_name = d.dataset_name AND m.ingested_at <= moment) AS monitors,
           (SELECT count(*) FROM stage_alerts a
            WHERE a.dataset_name = d.dataset_name
              AND a.ingested_at BETWEEN moment - INTERVAL 168 HOURS AND moment) AS alerts
    FROM moments d
    LEFT JOIN stage_assets c ON c.dataset_name = d.dataset_name AND c.ingested_at <= moment
    QUALIFY 1 = row_number() OVER (
        PARTITION BY report_date, dataset_id, d.dataset_name, domain_name
        ORDER BY c.ingested_at DESC, endorsed DESC, owner DESC, steward DESC, lineage_present DESC)
)
SELECT report_date, dataset_id, dataset_name, domain_name,
       unnest(['OBS_MONITOR_COVERAGE', 'OBS_ALERT_HEALTH', 'GOV_ENDORSEMENT', 'GOV_OWNERSHIP', 'GOV_LINEAGE'])
           AS metric_id,
       unnest([
           100 * sign(monitors),
           [100, 85, 85, 85, 60][least(alerts, 4) + 1],
           IF(endorsed, 100, 40),
           [30, 70, 100][list_count([owner, steward]) + 1],
           IF(lineage_present, 100, 50)
       ])::DOUBLE AS metric_score
FROM known
