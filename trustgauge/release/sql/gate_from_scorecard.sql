-- uses: gate_modes, evaluate_maturity
SELECT g.request_id, g.env, gate_mode,
       CASE WHEN gate_mode IS NULL THEN 'SKIPPED' WHEN e.request_id IS NULL THEN 'NO_DATA'
            WHEN gate_mode = 'block' AND overall_status = 'Not Ready' THEN 'BLOCKED' ELSE 'PASS' END AS outcome,
       e.request_id AS evaluation_id, total_score, blocked_reasons
FROM gate_modes g
LEFT JOIN evaluate_maturity e ON e.env = IF(gate_mode IS NULL, NULL, g.env) AND collected_at <= requested_at
QUALIFY row_number() OVER (PARTITION BY g.request_id ORDER BY collected_at DESC, e.request_id DESC) = 1
