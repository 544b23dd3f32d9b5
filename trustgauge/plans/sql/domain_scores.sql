-- uses: dataset_scores
SELECT report_date, domain_name, avg(dataset_score) AS domain_score,
       IF(domain_score < 75, 'Red', IF(domain_score < 90, 'Yellow', 'Green')) AS domain_status,
       count(*) AS dataset_count
FROM dataset_scores
GROUP BY 1, 2
