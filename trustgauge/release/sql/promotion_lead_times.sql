SELECT commit_sha, count(*) AS deployment_count,
       min(requested_at) FILTER (git_ref = 'refs/heads/dev') AS dev_at,
       min(requested_at) FILTER (git_ref = 'refs/heads/test') AS test_at,
       min(requested_at) FILTER (git_ref = 'refs/heads/prod') AS prod_at,
       (epoch_us(prod_at) - epoch_us(dev_at)) / 3.6e9 AS lead_hours,
       prod_at IS NOT NULL AND (test_at IS NULL OR test_at > prod_at) AS skipped_test
FROM job_requests
WHERE job = 'collect' AND commit_sha <> '' AND git_ref SIMILAR TO 'refs/heads/(dev|test|prod)'
GROUP BY 1
