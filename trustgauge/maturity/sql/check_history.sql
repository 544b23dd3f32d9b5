-- uses: check_results
SELECT row_number() OVER (PARTITION BY env ORDER BY collected_at DESC, check_id, request_id) AS ordinal,
       request_id, collected_at, env, run_id, check_id, dimension, weight, status_norm, score, weighted_score, notes
FROM check_results
