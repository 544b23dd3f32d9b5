-- uses: feed_rows, active_datasets
WITH newest AS (
    SELECT dataset_name, TRY_CAST(trim(doc ->> 'active', E' \t\n\r\f' || chr(11)) AS BOOLEAN) IS FALSE AS switched_off,
           lower(trim(doc ->> 'kind', ' ')) AS kind, TRY_CAST(doc ->> 'every_minutes' AS DOUBLE) AS every_minutes
    FROM feed_rows
    WHERE feed = 'monitors' AND id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY dataset_name, id
        ORDER BY ingested_at DESC NULLS LAST, switched_off DESC, kind DESC NULLS LAST, every_minutes DESC NULLS LAST
    ) = 1
), promises AS (
    SELECT DISTINCT dataset_id, dataset_name, domain_name, sla_minutes
    FROM active_datasets
    JOIN (VALUES ('hourly', 60), ('daily', 1440), ('weekly', 10080), ('monthly', 44640)) slas(sla, sla_minutes)
      ON sla = lower(trim(sla_freshness, ' '))
)
SELECT dataset_id, dataset_name, domain_name, sla_minutes, count(kind) AS freshness_monitors,
       min(every_minutes) AS checked_every_minutes, IF(count(kind) = 0, 'unmonitored', 'too_seldom') AS gap
FROM promises
LEFT JOIN (SELECT * FROM newest WHERE kind = 'freshness' AND NOT switched_off) USING (dataset_name)
GROUP BY 1, 2, 3, 4
HAVING count(*) FILTER (every_minutes <= sla_minutes) = 0
