-- uses: stage_alerts
SELECT dataset_name, first_day::TIMESTAMP AT TIME ZONE 'UTC' AS window_start,
       (first_day + 7)::TIMESTAMP AT TIME ZONE 'UTC' AS window_end,
       count(*) AS alert_count, IF(count(*) <= 3, 85, 60)::DOUBLE AS metric_score
FROM (SELECT dataset_name, alert_date - unnest(range(7))::INT AS first_day FROM stage_alerts)
WHERE dataset_name IS NOT NULL AND first_day IS NOT NULL
GROUP BY dataset_name, first_day
