-- uses: feed_rows
SELECT * FROM (
    SELECT ingested_at, dataset_name, id, severity,
           CASE WHEN regexp_full_match(doc ->> 'raised_at', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
                THEN try_strptime(doc ->> 'raised_at', '%Y-%m-%dT%H:%M:%SZ') AT TIME ZONE 'UTC' END AS raised_at
    FROM feed_rows
    WHERE feed = 'alerts' AND id IS NOT NULL
)
WHERE raised_at IS NOT NULL
