-- uses: profile_responses
SELECT client, endpoint, count(*) AS response_count, count(*) FILTER (usable) AS usable_count,
       max(fetched_at) FILTER (usable) AS last_usable_at,
       last(status_code ORDER BY fetched_at, response_id) AS last_status_code,
       last(usable ORDER BY fetched_at, response_id) AS usable_now
FROM (SELECT *, ok_http AND (payload_type IN ('list', 'dict')) IS TRUE AS usable FROM profile_responses)
JOIN (SELECT DISTINCT response_id, client, fetched_at FROM api_responses) USING (response_id)
GROUP BY 1, 2
