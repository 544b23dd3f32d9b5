-- uses: active_datasets, latest_assets, stage_monitors, stage_alerts
SELECT DATE '2024-01-31' AS report_date, d.* EXCLUDE (ingested_at, notes),
       (SELECT count(*) FROM stage_monitors m WHERE m.dataset_name = d.dataset_name) AS monitor_count,
       (SELECT count(*) FROM stage_alerts a
        WHERE a.dataset_name = d.dataset_name AND a.ingested_at >= TIMESTAMPTZ '2024-01-24 00:00:00+00'
       ) AS alert_count_7d,
       c.endorsed IS TRUE AS endorsed, c.owner, c.steward, c.lineage_present IS TRUE AS lineage_present,
       (EXISTS (SELECT 1 FROM stage_monitors m WHERE m.dataset_name = d.dataset_name))::INT AS monitored_dataset_flag
FROM active_datasets d
LEFT JOIN latest_assets c ON c.dataset_name = d.dataset_name
