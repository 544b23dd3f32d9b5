-- uses: collect_readiness
SELECT collected_at AS deployed_at, env, repo, bundle_name, commit_sha AS git_sha, git_ref, workflow_run_id, run_id
FROM collect_readiness
