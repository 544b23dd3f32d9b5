-- uses: check_results
SELECT request_id, env, dimension, sum(weighted_score) AS dimension_score, sum(weight)::BIGINT AS dimension_weight,
       count(*) FILTER (status_norm = 'Pass') AS pass_count, count(*) FILTER (status_norm = 'Partial') AS partial_count,
       count(*) FILTER (status_norm = 'Fail') AS fail_count, count(*) FILTER (status_norm = 'Unknown') AS unknown_count
FROM check_results
GROUP BY 1, 2, 3
