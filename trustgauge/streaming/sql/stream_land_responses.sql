-- uses: feed_responses
SELECT feed, (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_date, count(*) AS response_count,
       count(failure) AS failed_count, sum(len(records))::BIGINT AS record_count
FROM feed_responses
GROUP BY 1, 2
