-- uses: evaluate_maturity
SELECT *, coalesce((
    SELECT list(later.check_id ORDER BY later.check_id)
    FROM check_results later JOIN check_results earlier USING (check_id)
    WHERE later.request_id = runs.request_id AND earlier.request_id = previous_request_id
      AND later.score < earlier.score
), []) AS worsened_checks
FROM (
    SELECT request_id, env, collected_at, commit_sha, total_score,
           lag(request_id) OVER in_order AS previous_request_id, lag(total_score) OVER in_order AS previous_score,
           overall_status = 'Not Ready' AND lag(overall_status) OVER in_order = 'Ready' AS lost_readiness
    FROM evaluate_maturity
    WINDOW in_order AS (PARTITION BY env ORDER BY collected_at, request_id)
    QUALIFY total_score < previous_score OR lost_readiness
) runs
