-- uses: feed_responses
SELECT ingest_id, response_id, feed, failure AS reason FROM feed_responses WHERE failure IS NOT NULL
