-- uses: feed_rows
SELECT ingested_at, dataset_name, payload FROM feed_rows WHERE feed = 'monitors' AND payload IS NOT NULL
