-- uses: feed_rows
WITH listings AS (
    SELECT *, ingested_at IS NOT DISTINCT FROM max(ingested_at) OVER (PARTITION BY feed, dataset_name, id)
              AND NOT TRY_CAST(trim(doc ->> 'active', E' \t\n\r\f' || chr(11)) AS BOOLEAN) AS switched_off
    FROM feed_rows
    WHERE dataset_name IS NOT NULL
      AND (feed = 'monitors' OR feed = 'alerts' AND ingested_at >= TIMESTAMPTZ '2024-01-24 00:00:00+00')
)
SELECT dataset_name, count(*) FILTER (feed = 'monitors') AS monitor_rows,
       count(DISTINCT id) FILTER (feed = 'monitors') AS distinct_monitors,
       distinct_monitors - count(DISTINCT id) FILTER (feed = 'monitors' AND switched_off) AS active_monitors,
       count(*) FILTER (feed = 'alerts') AS alert_rows_7d,
       count(DISTINCT id) FILTER (feed = 'alerts') AS distinct_alerts_7d
FROM listings
GROUP BY 1
