-- uses: payload_objects
SELECT feed, (ingested_at AT TIME ZONE 'UTC')::DATE AS ingest_date, count(*) AS row_count,
       count(*) - count(payload) AS null_payloads, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM payload_objects
GROUP BY 1, 2
