-- uses: submitted_jobs
SELECT request_id, requested_at AS collected_at, env, coalesce(nullif(run_id, ''), 'unknown') AS run_id,
       nullif(commit_sha, '') AS commit_sha, true AS readiness_passed,
       []::VARCHAR[] AS blocked_reasons, []::VARCHAR[] AS warned_reasons, '{}' AS gate_summary_json,
       nullif(repo, '') AS repo, coalesce(nullif(bundle_name, ''), 'unknown') AS bundle_name,
       nullif(git_ref, '') AS git_ref, nullif(workflow_run_id, '') AS workflow_run_id
FROM submitted_jobs
WHERE job = 'collect'
