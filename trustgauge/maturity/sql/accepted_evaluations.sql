-- uses: submitted_jobs
SELECT * FROM (
    SELECT request_id, requested_at AS collected_at, env, coalesce(nullif(run_id, ''), 'manual') AS run_id,
           nullif(commit_sha, '') AS commit_sha,
           CASE WHEN regexp_matches(status_json, '[^\t-\r\x85\pZ]') IS NOT TRUE THEN []
                WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]') END AS overrides
    FROM (SELECT *, IF(json_valid(status_json), status_json, NULL) AS doc FROM submitted_jobs WHERE job = 'evaluate')
)
WHERE len(list_filter(overrides, lambda item: (item ->> 'check_id') IS NULL)) = 0
