WITH newest AS (
    SELECT * FROM check_statuses
    QUALIFY row_number() OVER (PARTITION BY env, check_id ORDER BY updated_at DESC, status DESC) = 1
)
SELECT own.env, check_id, own.status AS own_status, own.updated_at AS own_updated_at,
       shared.status AS global_status, shared.updated_at AS global_updated_at
FROM newest own JOIN newest shared USING (check_id)
WHERE own.env IS NOT NULL AND shared.env IS NULL AND shared.updated_at > own.updated_at AND shared.status <> own.status
