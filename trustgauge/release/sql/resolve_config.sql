-- uses: submitted_jobs
WITH text_keys AS (
    SELECT config_key FROM maturity_config WHERE value_type = 'string' UNION SELECT 'enforcement_mode'
), asked AS (
    SELECT DISTINCT env, unnest((SELECT list(config_key) FROM text_keys)) AS config_key FROM submitted_jobs
)
SELECT a.env, a.config_key,
       coalesce(nullif(value_string, ''), IF(a.config_key = 'enforcement_mode', 'warn', NULL)) AS resolved_value,
       CASE WHEN nullif(value_string, '') IS NULL THEN 'default' WHEN c.env = '*' THEN 'fallback' ELSE 'env' END
           AS resolved_from
FROM (SELECT *, unnest([env, '*']) AS scope FROM asked) a
LEFT JOIN maturity_config c ON c.config_key = a.config_key AND c.env = scope
QUALIFY 1 = row_number() OVER (
    PARTITION BY a.env, a.config_key ORDER BY c.env = a.env DESC, updated_at DESC, value_string DESC)
