-- uses: feed_rows
WITH RECURSIVE links AS (
    SELECT DISTINCT lower(trim(element ->> '$', ' ')) AS src, dataset_name AS dst
    FROM (SELECT dataset_name, unnest(json_extract(doc, '$.upstream[*]')) AS element
          FROM feed_rows WHERE feed = 'assets')
    WHERE json_type(element) = 'VARCHAR' AND src <> '' AND dst <> '' AND src <> dst
), levels AS (
    SELECT DISTINCT src, 0 AS hops, [src] AS frontier, [src] AS seen FROM links
    UNION ALL
    SELECT l.src, hops + 1, list(DISTINCT dst), seen || list(DISTINCT dst)
    FROM (SELECT src, hops, seen, unnest(frontier) AS node FROM levels) l
    JOIN links ON links.src = node
    WHERE NOT list_contains(seen, dst)
    GROUP BY l.src, hops, seen
)
SELECT src, unnest(frontier) AS dst, hops FROM levels WHERE hops > 0
