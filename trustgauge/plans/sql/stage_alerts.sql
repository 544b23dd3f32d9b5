-- uses: feed_rows
SELECT ingested_at, (ingested_at AT TIME ZONE 'UTC')::DATE AS alert_date, dataset_name, severity, payload
FROM feed_rows
WHERE feed = 'alerts' AND payload IS NOT NULL
