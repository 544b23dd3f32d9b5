-- uses: metric_scores
SELECT report_date, dataset_id, dataset_name, domain_name, avg(metric_score) AS dataset_score,
       IF(dataset_score < 75, 'Red', IF(dataset_score < 90, 'Yellow', 'Green')) AS dataset_status
FROM metric_scores
GROUP BY 1, 2, 3, 4
