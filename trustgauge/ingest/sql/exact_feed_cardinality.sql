-- uses: feed_rows
WITH dated AS (
    SELECT feed, (ingested_at AT TIME ZONE 'UTC')::DATE AS ingest_date, dataset_name
    FROM feed_rows WHERE dataset_name IS NOT NULL AND ingested_at IS NOT NULL
)
SELECT feed, ingest_date, count(*) AS row_count, count(DISTINCT dataset_name) AS names_day,
       (SELECT count(DISTINCT w.dataset_name) FROM dated w
        WHERE w.feed = d.feed AND d.ingest_date - w.ingest_date BETWEEN 0 AND 6) AS names_7d
FROM dated d
GROUP BY 1, 2
