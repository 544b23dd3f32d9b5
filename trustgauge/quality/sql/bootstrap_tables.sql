SELECT table_name, layer, ['ingested_at', 'payload'] AS column_names, row_count, created
FROM (VALUES
    ('monitor_payloads', 'raw', (SELECT count(*) FROM monitor_payloads), false),
    ('alert_payloads', 'raw', (SELECT count(*) FROM alert_payloads), false),
    ('asset_payloads', 'raw', 0, true),
    ('metric_definitions', 'staging', 0, true),
    ('dataset_inventory', 'staging', 0, true)
) AS stored(table_name, layer, row_count, created)
