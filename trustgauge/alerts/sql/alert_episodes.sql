-- uses: raised_alerts
WITH gaps AS (
    SELECT *, epoch(raised_at) - epoch(lag(raised_at) OVER (PARTITION BY dataset_name ORDER BY raised_at)) AS gap
    FROM (SELECT DISTINCT dataset_name, id, raised_at FROM raised_alerts WHERE dataset_name IS NOT NULL)
)
SELECT dataset_name, min(raised_at) AS started_at, max(raised_at) AS ended_at, count(*) AS alert_count
FROM (SELECT *, count(*) FILTER (gap > 3600) OVER (PARTITION BY dataset_name ORDER BY raised_at) AS episode FROM gaps)
GROUP BY dataset_name, episode
