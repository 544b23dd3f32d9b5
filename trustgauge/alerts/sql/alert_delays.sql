-- uses: raised_alerts
SELECT lower(severity) AS severity, floor((epoch_us(min(ingested_at)) - epoch_us(raised_at)) / 1e6)::BIGINT AS seconds
FROM raised_alerts
WHERE ingested_at IS NOT NULL
GROUP BY id, raised_at, lower(severity)
