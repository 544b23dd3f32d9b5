-- uses: quality_seed
SELECT ingest_id, ok,
       (SELECT count(*) FROM ingested_records r WHERE r.ingest_id = i.ingest_id AND feed = 'monitors') AS monitor_count,
       (SELECT count(*) FROM ingested_records r WHERE r.ingest_id = i.ingest_id AND feed = 'alerts') AS alert_count,
       (SELECT count(*) FROM ingested_records r WHERE r.ingest_id = i.ingest_id AND feed = 'assets') AS asset_count,
       (SELECT count(*) FROM quality_seed s WHERE s.ingest_id = i.ingest_id) AS seed_count
FROM (SELECT ingest_id, count(failure) = 0 AS ok FROM feed_responses WHERE ingest_id IS NOT NULL GROUP BY 1) i
