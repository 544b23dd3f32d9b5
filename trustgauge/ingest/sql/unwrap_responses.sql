-- uses: feed_responses
SELECT response_id, ordinal, ingest_id, feed,
       payload ->> 'id' AS record_id, payload ->> 'value' AS record_value, payload
FROM (
    SELECT *, IF(client = 'sdk' AND json_type(element) IS DISTINCT FROM 'OBJECT',
                 json_object('value', coalesce(element ->> '$', 'null'))::VARCHAR,
                 coalesce(element::VARCHAR, 'null')) AS payload
    FROM (
        SELECT response_id, ingest_id, feed, client, unnest(records) AS element,
               (generate_subscripts(records, 1) - 1)::INT AS ordinal
        FROM feed_responses
    )
)
