-- uses: gate_decision
SELECT g.request_id, g.env, requested_at, IF(override IN ('skip', 'warn_only'), override, 'own_mode') AS bypass,
       d.outcome,
       CASE WHEN s.run_id IS NULL THEN 'NO_DATA' WHEN configured = 'block' AND blocked <> [] THEN 'BLOCKED' END
           AS outcome_as_configured,
       blocked AS blocked_reasons
FROM gate_modes g
JOIN gate_decision d ON d.request_id = g.request_id AND d.outcome IN ('PASS', 'SKIPPED')
LEFT JOIN (
    SELECT *, coalesce(blocked_reasons, []) AS blocked, coalesce(warned_reasons, []) AS warned FROM readiness_snapshots
) s ON s.env = g.env AND collected_at <= requested_at
QUALIFY outcome_as_configured IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY g.request_id ORDER BY collected_at DESC, s.run_id DESC, blocked DESC, warned DESC)
