-- uses: daily_metric_scores
SELECT * FROM (
    SELECT today.report_date, today.dataset_id, today.dataset_name, today.domain_name,
           avg(eve.metric_score) AS old_score,
           IF(old_score < 75, 'Red', IF(old_score < 90, 'Yellow', 'Green')) AS old_status,
           avg(today.metric_score) AS new_score,
           IF(new_score < 75, 'Red', IF(new_score < 90, 'Yellow', 'Green')) AS new_status,
           list(today.metric_id ORDER BY today.metric_id) FILTER (today.metric_score <> eve.metric_score)
               AS changed_metrics
    FROM daily_metric_scores today
    JOIN daily_metric_scores eve
      ON eve.report_date + 1 = today.report_date AND eve.metric_id = today.metric_id
     AND eve.dataset_id IS NOT DISTINCT FROM today.dataset_id
     AND eve.dataset_name IS NOT DISTINCT FROM today.dataset_name
     AND eve.domain_name IS NOT DISTINCT FROM today.domain_name
    GROUP BY 1, 2, 3, 4
)
WHERE old_status <> new_status
