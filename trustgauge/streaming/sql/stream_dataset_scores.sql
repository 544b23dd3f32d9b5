-- uses: dataset_scores
SELECT * EXCLUDE (report_date) FROM dataset_scores
