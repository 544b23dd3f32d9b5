-- uses: unwrap_responses
SELECT r.*, f.fetched_at
FROM unwrap_responses r
JOIN feed_responses f USING (response_id)
WHERE r.ingest_id IN (SELECT ingest_id FROM feed_responses GROUP BY 1 HAVING count(failure) = 0)
