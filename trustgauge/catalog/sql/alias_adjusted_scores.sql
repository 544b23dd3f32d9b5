-- uses: dataset_alias_groups, dataset_scores, evidence_counts
WITH pooled AS (
    SELECT group_name, endorsed, owner, steward, lineage_present,
           coalesce(sum(monitor_count) OVER (PARTITION BY group_name), 0) AS monitors,
           coalesce(sum(alert_count_7d) OVER (PARTITION BY group_name), 0)::BIGINT AS alerts
    FROM dataset_alias_groups
    LEFT JOIN evidence_counts USING (dataset_name)
    LEFT JOIN latest_assets USING (dataset_name)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY group_name
        ORDER BY ingested_at DESC, endorsed DESC, owner DESC, steward DESC, lineage_present DESC)
)
SELECT dataset_id, dataset_name, domain_name, group_name, dataset_score, dataset_status,
       list_avg([
           IF(monitors > 0, 100, 0),
           [100, 85, 85, 85, 60][least(alerts, 4) + 1],
           IF(endorsed, 100, 40),
           [30, 70, 100][list_count([owner, steward]) + 1],
           IF(lineage_present, 100, 50)
       ]) AS merged_score,
       IF(merged_score < 75, 'Red', IF(merged_score < 90, 'Yellow', 'Green')) AS merged_status
FROM dataset_scores
JOIN dataset_alias_groups USING (dataset_name)
JOIN pooled USING (group_name)
WHERE group_size > 1
