-- uses: feed_rows
SELECT DISTINCT a.id AS alert_id, a.ingested_at AS alert_at, m.id AS monitor_id, m.ingested_at AS monitor_at,
       TRY_CAST(trim(m.doc ->> 'active', E' \t\n\r\f' || chr(11)) AS BOOLEAN) AS monitor_active
FROM (SELECT *, doc ->> 'monitor_id' AS raised_by FROM feed_rows WHERE feed = 'alerts' AND id IS NOT NULL) a
JOIN (SELECT * FROM feed_rows WHERE feed = 'monitors') m ON m.id = raised_by
WHERE m.ingested_at BETWEEN a.ingested_at - INTERVAL 168 HOURS AND a.ingested_at
