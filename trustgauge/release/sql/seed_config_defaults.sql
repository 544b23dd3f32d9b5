SELECT 'existing' AS store, * FROM maturity_config
UNION ALL BY NAME
SELECT store, '*' AS env, 'enforcement_mode' AS config_key, 'string' AS value_type, 'warn' AS value_string,
       'Default enforcement mode (*): warn' AS description, TIMESTAMPTZ '2024-01-31 00:00:00+00' AS updated_at
FROM (VALUES ('existing'), ('fresh')) AS stores(store)
WHERE store = 'fresh'
   OR NOT EXISTS (SELECT 1 FROM maturity_config c WHERE c.env = '*' AND c.config_key = 'enforcement_mode')
