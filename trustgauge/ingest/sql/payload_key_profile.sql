-- uses: payload_objects
SELECT feed, json_key, json_type, count(*) AS row_count,
       count(*) / (SELECT count(doc) FROM payload_objects p WHERE p.feed = members.feed) AS share,
       min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM (
    SELECT feed, ingested_at, member.key AS json_key,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(member.type) END AS json_type
    FROM payload_objects, json_each(doc) AS member
) members
GROUP BY 1, 2, 3
