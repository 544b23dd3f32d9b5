-- uses: latest_status
SELECT env, check_id, dimension, weight, coalesce(status, 'Unknown') AS status, is_global IS TRUE AS inherited
FROM (SELECT DISTINCT env, unnest((SELECT list(check_id) FROM check_definitions)) AS check_id FROM submitted_jobs)
JOIN check_definitions USING (check_id)
LEFT JOIN latest_status USING (env, check_id)
