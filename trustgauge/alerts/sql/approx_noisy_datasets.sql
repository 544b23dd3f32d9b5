-- uses: stage_alerts
SELECT date_trunc('week', alert_date)::DATE AS week_start, dataset_name, count(*) AS estimated_rows,
       (sum(count(*)) OVER (PARTITION BY week_start))::BIGINT AS week_rows
FROM stage_alerts
WHERE dataset_name IS NOT NULL AND alert_date IS NOT NULL
GROUP BY 1, 2
QUALIFY estimated_rows * 500 >= week_rows
