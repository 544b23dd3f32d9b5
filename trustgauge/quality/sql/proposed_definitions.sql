SELECT kind, unnest(json_extract(doc -> kind, '$[*]')) AS doc
FROM (
    SELECT kind, IF(json_valid(file_text), file_text, NULL) AS doc
    FROM source_files
    WHERE kind IN ('metrics', 'datasets') AND file_format = 'json'
)
