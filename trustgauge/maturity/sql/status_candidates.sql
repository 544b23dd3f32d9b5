-- uses: submitted_jobs
SELECT e.env, s.* EXCLUDE (env), s.env IS NULL AS is_global
FROM (SELECT DISTINCT env, unnest([env, NULL]) AS scope FROM submitted_jobs) e
JOIN check_statuses s ON s.env IS NOT DISTINCT FROM scope
