SELECT env, collected_at, run_id, commit_sha, readiness_passed, blocked AS blocked_reasons, warned AS warned_reasons
FROM (SELECT *, coalesce(blocked_reasons, []) AS blocked, coalesce(warned_reasons, []) AS warned
      FROM readiness_snapshots)
QUALIFY 1 = row_number() OVER (
    PARTITION BY env
    ORDER BY collected_at DESC, run_id DESC, blocked DESC, warned DESC, commit_sha DESC, readiness_passed DESC)
