-- uses: payload_objects
SELECT *,
       lower(trim(CASE feed
           WHEN 'assets' THEN coalesce(doc ->> 'name', doc ->> 'title', doc ->> 'dataset_name', doc ->> 'table_name')
           ELSE coalesce(doc ->> 'dataset_name', doc ->> 'dataset', doc ->> 'table_name', doc ->> 'table')
       END, ' ')) AS dataset_name,
       doc ->> 'id' AS id,
       coalesce(doc ->> 'severity', doc ->> 'priority') AS severity
FROM payload_objects
