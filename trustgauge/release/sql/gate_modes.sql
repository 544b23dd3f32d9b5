-- uses: submitted_jobs
SELECT *, CASE
    WHEN override = 'skip' THEN NULL
    WHEN override = 'warn_only' THEN 'warn'
    WHEN coalesce(nullif(asked, ''), configured) IN ('off', 'block') THEN coalesce(nullif(asked, ''), configured)
    ELSE 'warn'
END AS gate_mode
FROM (
    SELECT request_id, j.env, requested_at,
           lower(regexp_replace(maturity_override, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS override,
           lower(regexp_replace(enforcement_mode, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS asked,
           lower(regexp_replace(value_string, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS configured
    FROM (SELECT *, unnest([env, '*']) AS scope FROM submitted_jobs WHERE job = 'gate') j
    LEFT JOIN (SELECT * FROM maturity_config WHERE config_key = 'enforcement_mode') c
      ON c.env = scope AND c.updated_at <= requested_at
    QUALIFY 1 = row_number() OVER (
        PARTITION BY request_id ORDER BY c.env = j.env DESC, c.updated_at DESC, value_string DESC)
)
