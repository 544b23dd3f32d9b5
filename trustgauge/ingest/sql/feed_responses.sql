SELECT *, CASE
    WHEN failure IS NOT NULL OR json_type(doc) = 'NULL' THEN []
    WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]')
    WHEN json_type(doc) = 'OBJECT' THEN coalesce(
        json_extract(doc -> list_filter(envelope_keys, lambda k: json_type(doc -> k) = 'ARRAY')[1], '$[*]'), [doc])
    WHEN client = 'sdk' THEN [doc]
    ELSE []
END AS records
FROM (
    SELECT DISTINCT response_id, ingest_id, fetched_at, client, feed,
           IF(json_valid(body), body, NULL)::JSON AS doc,
           CASE WHEN status_code IS NULL THEN 'no reply'
                WHEN status_code >= 400 THEN 'HTTP status ' || status_code
                WHEN json_valid(body) IS NOT TRUE THEN 'the body is not valid JSON' END AS failure,
           CASE client WHEN 'sdk' THEN ['items', 'results', 'data', 'monitors', 'alerts', 'issues', 'metrics']
                       WHEN 'catalog' THEN ['results', 'data', 'objects']
                       ELSE ['results', 'data', 'items'] END AS envelope_keys
    FROM api_responses
    WHERE feed IN ('monitors', 'alerts', 'assets')
)
