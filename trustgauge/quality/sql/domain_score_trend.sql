-- uses: dataset_score_history
SELECT report_date, domain_name, count(*) AS dataset_count, count(*) FILTER (dataset_status = 'Red') AS red_count,
       avg(dataset_score) AS domain_score,
       IF(domain_score < 75, 'Red', IF(domain_score < 90, 'Yellow', 'Green')) AS domain_status,
       lag(avg(dataset_score), 7) OVER (PARTITION BY domain_name ORDER BY report_date) AS score_week_before
FROM dataset_score_history
GROUP BY 1, 2
