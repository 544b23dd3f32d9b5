SELECT *, CASE WHEN json_valid(payload) THEN IF(json_type(payload) = 'OBJECT', payload, NULL) END AS doc
FROM (
    SELECT 'monitors' AS feed, * FROM monitor_payloads
    UNION ALL SELECT 'alerts', * FROM alert_payloads
    UNION ALL SELECT 'assets', * FROM asset_payloads
)
