WITH asked AS (
    SELECT DISTINCT env, unnest((SELECT list(check_id) FROM check_definitions)) AS check_id
    FROM check_statuses WHERE env IS NOT NULL
), winners AS (
    SELECT a.env, a.check_id, coalesce(s.status, 'Unknown') AS status
    FROM (SELECT *, unnest([env, NULL]) AS scope FROM asked) a
    LEFT JOIN check_statuses s ON s.check_id = a.check_id AND s.env IS NOT DISTINCT FROM scope
    QUALIFY 1 = row_number() OVER (
        PARTITION BY a.env, a.check_id ORDER BY s.env IS NULL, updated_at DESC, s.status DESC)
)
SELECT env, sum(weight * CASE status WHEN 'Pass' THEN 1 WHEN 'Partial' THEN 0.5 ELSE 0 END)::DOUBLE AS total_score,
       IF(bool_or(dimension = 'Security' AND status = 'Fail'), 'Not Ready', 'Ready') AS overall_status,
       count(*) FILTER (status = 'Unknown') AS unknown_count
FROM winners JOIN check_definitions USING (check_id)
GROUP BY 1
