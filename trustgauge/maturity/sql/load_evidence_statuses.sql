-- uses: submitted_jobs, csv_records
WITH records AS (
    SELECT file_id, check_id, notes,
           CASE WHEN lower(trim(status, ' ')) SIMILAR TO 'pass(ed)?' THEN 'Pass'
                WHEN lower(trim(status, ' ')) SIMILAR TO 'partial(ly)?' THEN 'Partial'
                WHEN lower(trim(status, ' ')) SIMILAR TO 'fail(ed)?' THEN 'Fail' ELSE 'Unknown' END AS status
    FROM csv_records
    WHERE is_record AND list_has_all(header, ['check_id', 'status', 'notes'])
    QUALIFY bool_and(check_id IS NOT NULL) OVER (PARTITION BY file_id)
    UNION ALL
    SELECT NULL, check_id, 'TODO: derive from evidence', 'Unknown' FROM check_definitions
)
SELECT request_id, check_id, status, notes, env, requested_at AS updated_at,
       coalesce(nullif(updated_by, ''), 'evidence_stub') AS updated_by,
       (lower(regexp_replace(write_mode, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) = 'append') IS TRUE AS written
FROM submitted_jobs j
JOIN records r ON r.file_id IS NOT DISTINCT FROM j.file_id
WHERE job = 'evidence'
