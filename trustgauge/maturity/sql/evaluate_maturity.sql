-- uses: check_results
SELECT request_id, collected_at, env, run_id, commit_sha, total_score,
       IF(blocked, 'Not Ready', 'Ready') AS overall_status,
       IF(blocked, ['Security check failed'], []) AS blocked_reasons,
       IF(missing > 0, [missing || ' checks missing status'], []) AS warned_reasons,
       json_object('checks', checks, 'scorecard_source', 'embedded', 'scorecard_path', '')::VARCHAR AS details_json
FROM (
    SELECT request_id, collected_at, env, run_id, commit_sha, sum(weighted_score) AS total_score,
           bool_or(dimension = 'Security' AND status_norm = 'Fail') AS blocked,
           count(*) FILTER (status_norm = 'Unknown') AS missing,
           list(json_merge_patch('{}', to_json(
               struct_pack(check_id, dimension, check_name, weight, status_norm, notes, weighted_score)
           )) ORDER BY check_id) AS checks
    FROM check_results
    GROUP BY 1, 2, 3, 4, 5
)
