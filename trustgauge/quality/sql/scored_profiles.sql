-- uses: dataset_scores
SELECT q.*, dataset_score, dataset_status
FROM quality_360 q
JOIN dataset_scores s
  ON q.dataset_id IS NOT DISTINCT FROM s.dataset_id AND q.dataset_name IS NOT DISTINCT FROM s.dataset_name
 AND q.domain_name IS NOT DISTINCT FROM s.domain_name
