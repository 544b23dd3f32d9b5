SELECT ingested_at, doc ->> 'dataset_id' AS dataset_id, lower(trim(doc ->> 'dataset_name', ' ')) AS dataset_name,
       doc ->> 'domain_name' AS domain_name, doc ->> 'business_owner' AS business_owner,
       doc ->> 'technical_owner' AS technical_owner, doc ->> 'criticality' AS criticality,
       doc ->> 'sla_freshness' AS sla_freshness,
       TRY_CAST(trim(doc ->> 'contains_pii', E' \t\n\r\f' || chr(11)) AS BOOLEAN) AS contains_pii,
       TRY_CAST(trim(doc ->> 'is_active', E' \t\n\r\f' || chr(11)) AS BOOLEAN) AS is_active,
       doc ->> 'notes' AS notes
FROM (SELECT ingested_at, IF(json_valid(payload), payload, NULL) AS doc FROM dataset_inventory)
