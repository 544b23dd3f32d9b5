SELECT * REPLACE (coalesce(nullif(env, ''), 'unknown') AS env) FROM job_requests
