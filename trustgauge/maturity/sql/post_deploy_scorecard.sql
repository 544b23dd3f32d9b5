-- uses: parse_status_overrides, load_baseline_statuses, load_evidence_statuses
WITH log AS (
    SELECT env, check_id, updated_at, status FROM check_statuses
    UNION ALL SELECT env, check_id, updated_at, status FROM parse_status_overrides
    UNION ALL SELECT env, check_id, updated_at, status FROM load_baseline_statuses
    UNION ALL SELECT env, check_id, updated_at, status FROM load_evidence_statuses WHERE written
), asked AS (
    SELECT request_id, collected_at, env, run_id, unnest((SELECT list(check_id) FROM check_definitions)) AS check_id
    FROM accepted_evaluations
), winners AS (
    SELECT a.*, coalesce(l.status, 'Unknown') AS status
    FROM (SELECT *, unnest([env, NULL]) AS scope FROM asked) a
    LEFT JOIN log l ON l.check_id = a.check_id AND l.env IS NOT DISTINCT FROM scope AND l.updated_at <= collected_at
    QUALIFY 1 = row_number() OVER (
        PARTITION BY request_id, a.check_id ORDER BY l.env IS NULL, l.updated_at DESC, l.status DESC)
)
SELECT * EXCLUDE (blocked, missing), IF(blocked, 'Not Ready', 'Ready') AS overall_status,
       IF(blocked, ['Security check failed'], []) AS blocked_reasons,
       IF(missing > 0, [missing || ' checks missing status'], []) AS warned_reasons
FROM (
    SELECT request_id, collected_at, env, run_id,
           sum(weight * CASE status WHEN 'Pass' THEN 1 WHEN 'Partial' THEN 0.5 ELSE 0 END)::DOUBLE AS total_score,
           bool_or(dimension = 'Security' AND status = 'Fail') AS blocked,
           count(*) FILTER (status = 'Unknown') AS missing
    FROM winners JOIN check_definitions USING (check_id)
    GROUP BY 1, 2, 3, 4
)
