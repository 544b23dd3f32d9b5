-- uses: scored_profiles
WITH weakest AS (
    SELECT p.domain_name, p.dataset_id, p.dataset_name, dataset_score, alert_count_7d,
           metric_id AS weakest_metric, (100 - metric_score) / 5 AS points_to_gain
    FROM scored_profiles p
    JOIN metric_scores m
      ON p.dataset_id IS NOT DISTINCT FROM m.dataset_id AND p.dataset_name IS NOT DISTINCT FROM m.dataset_name
     AND p.domain_name IS NOT DISTINCT FROM m.domain_name
    WHERE dataset_status <> 'Green'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY p.dataset_id, p.dataset_name, p.domain_name ORDER BY metric_score, metric_id)
)
SELECT domain_name,
       row_number() OVER (
           PARTITION BY domain_name
           ORDER BY dataset_score, alert_count_7d DESC, dataset_id NULLS FIRST, dataset_name NULLS FIRST
       )::INT AS queue_rank,
       * EXCLUDE (domain_name)
FROM weakest
QUALIFY queue_rank <= 20
