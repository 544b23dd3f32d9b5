-- uses: feed_rows
SELECT id AS alert_id, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
       count(DISTINCT ingested_at) AS listing_count, first(state ORDER BY ingested_at DESC, state DESC) AS last_state,
       min(ingested_at) FILTER (state = 'closed') AS closed_at
FROM (SELECT *, doc ->> 'state' AS state FROM feed_rows)
WHERE feed = 'alerts' AND id IS NOT NULL AND ingested_at IS NOT NULL
GROUP BY 1
