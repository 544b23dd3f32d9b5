SELECT ingested_at, doc ->> 'metric_id' AS metric_id, doc ->> 'metric_name' AS metric_name,
       doc ->> 'section' AS section,
       CASE WHEN regexp_full_match(doc ->> 'weight', ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN trim(doc ->> 'weight')::DOUBLE END AS weight,
       doc ->> 'formula' AS formula, doc ->> 'threshold_green' AS threshold_green,
       doc ->> 'threshold_yellow' AS threshold_yellow, doc ->> 'threshold_red' AS threshold_red,
       doc ->> 'owner_team' AS owner_team, doc ->> 'description' AS description
FROM (SELECT ingested_at, IF(json_valid(payload), payload, NULL) AS doc FROM metric_definitions)
