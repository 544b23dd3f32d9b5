-- uses: status_candidates
SELECT env, check_id, status, notes, updated_at, updated_by
FROM status_candidates
QUALIFY 1 = row_number() OVER (
    PARTITION BY env, check_id ORDER BY updated_at DESC, status DESC, notes DESC, updated_by DESC)
