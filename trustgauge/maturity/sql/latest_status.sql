-- uses: status_candidates
SELECT env, check_id, status, notes, updated_at, is_global
FROM status_candidates
QUALIFY row_number() OVER (PARTITION BY env, check_id ORDER BY is_global, updated_at DESC, status DESC, notes DESC) = 1
