SELECT response_id, endpoint, status_code, (status_code BETWEEN 200 AND 299) IS TRUE AS ok_http,
       CASE WHEN examined THEN CASE json_type(doc)
           WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'dict' WHEN 'VARCHAR' THEN 'str' WHEN 'BOOLEAN' THEN 'bool'
           WHEN 'BIGINT' THEN 'int' WHEN 'UBIGINT' THEN 'int' WHEN 'DOUBLE' THEN 'float' WHEN 'NULL' THEN 'NoneType'
           ELSE 'non_json' END END AS payload_type,
       IF(payload_type = 'list', json_array_length(doc)::INT, NULL) AS sample_count,
       IF(payload_type = 'dict', list_sort(list_distinct(json_keys(doc)))[:10], NULL) AS first_keys
FROM (
    SELECT DISTINCT *, IF(json_valid(body), body, NULL) AS doc,
           status_code IS NOT NULL AND (client <> 'observability' OR content_type LIKE '%application/json%') AS examined
    FROM api_responses
)
