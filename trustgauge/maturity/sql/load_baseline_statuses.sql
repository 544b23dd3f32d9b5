-- uses: submitted_jobs
SELECT request_id, printf('CHK-%02d', number) AS check_id,
       CASE number WHEN 1 THEN 'Pass' WHEN 7 THEN 'Fail' ELSE 'Partial' END AS status,
       'Baseline; not yet assessed for this environment' AS notes,
       env, requested_at AS updated_at, coalesce(nullif(updated_by, ''), 'notebook') AS updated_by
FROM (SELECT *, unnest(range(1, 11)) AS number FROM submitted_jobs WHERE job = 'baseline')
