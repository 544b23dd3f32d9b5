-- uses: csv_records
SELECT file_id, count(*) FILTER (is_record) AS check_count,
       count(*) FILTER (is_record AND (points IS NULL OR filled IS NOT TRUE)) AS incomplete_count,
       coalesce(list_sort(list(DISTINCT check_id) FILTER (uses > 1)), []) AS repeated_ids,
       coalesce(round(sum(points), 12), 0) AS weight_sum,
       incomplete_count = 0 AND repeated_ids = [] AND trunc(weight_sum) = 100 AS ok
FROM (
    SELECT *, count(check_id) OVER (PARTITION BY file_id, check_id) AS uses,
       len(list_filter([check_id, dimension, check_name],
                       lambda x: regexp_matches(x, '[^\t-\r\x85\pZ]'))) = 3 AS filled,
       CASE WHEN regexp_full_match(weight, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN trim(weight)::DOUBLE END AS points
    FROM csv_records
    WHERE file_id IN (SELECT file_id FROM source_files WHERE kind = 'checklist')
)
GROUP BY 1
