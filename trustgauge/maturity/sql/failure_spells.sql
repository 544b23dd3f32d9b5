WITH instants AS (
    SELECT env, check_id, updated_at, max(status) AS status FROM check_statuses GROUP BY 1, 2, 3
), numbered AS (
    SELECT *, count(*) FILTER (status = 'Pass') OVER (
        PARTITION BY env, check_id ORDER BY updated_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS passes_before
    FROM instants
)
SELECT env, check_id, min(updated_at) FILTER (status = 'Fail') AS opened_at,
       min(updated_at) FILTER (status = 'Pass') AS closed_at, count(*) FILTER (status = 'Fail') AS fail_count,
       (epoch_us(closed_at) - epoch_us(opened_at)) / 3.6e9 AS repair_hours
FROM numbered
GROUP BY env, check_id, passes_before
HAVING fail_count > 0
