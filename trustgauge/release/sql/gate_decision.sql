-- uses: gate_modes
SELECT request_id, g.env, gate_mode,
       CASE WHEN gate_mode IS NULL THEN 'SKIPPED' WHEN run_id IS NULL THEN 'NO_DATA'
            WHEN gate_mode = 'block' AND blocked <> [] THEN 'BLOCKED' ELSE 'PASS' END AS outcome,
       run_id, blocked AS blocked_reasons, warned AS warned_reasons
FROM gate_modes g
LEFT JOIN (
    SELECT *, coalesce(blocked_reasons, []) AS blocked, coalesce(warned_reasons, []) AS warned FROM readiness_snapshots
) s ON s.env = IF(gate_mode IS NULL, NULL, g.env) AND collected_at <= requested_at
QUALIFY 1 = row_number() OVER (
    PARTITION BY request_id ORDER BY collected_at DESC, run_id DESC, blocked DESC, warned DESC)
