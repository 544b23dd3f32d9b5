-- uses: feed_rows
SELECT feed, dataset_name AS view_name, seed_name, count(*) AS row_count
FROM (
    SELECT *, doc ->> list_filter(
                  IF(feed = 'assets', ['dataset_name', 'name', 'title'], ['dataset_name', 'dataset']),
                  lambda k: (doc -> k)::VARCHAR NOT IN ('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}')
              )[1] AS raw_name,
           nullif(lower(regexp_replace(raw_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), '') AS seed_name
    FROM feed_rows
)
WHERE dataset_name IS DISTINCT FROM seed_name
GROUP BY 1, 2, 3
