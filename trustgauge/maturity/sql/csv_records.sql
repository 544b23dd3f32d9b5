WITH lines AS (
    SELECT file_id, list_transform(
        list_filter(regexp_split_to_array(ltrim(file_text, chr(65279)), '\r?\n'), lambda line: line <> ''),
        lambda line: list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda cell: nullif(IF(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), ''))) AS cells
    FROM source_files
), records AS (
    SELECT file_id, list_transform(cells[1], lambda name: lower(name)) AS header,
           unnest(cells[2:]) AS record, generate_subscripts(cells[2:], 1) AS place
    FROM lines
    UNION ALL
    SELECT file_id, list_transform(cells[1], lambda name: lower(name)), NULL, NULL FROM lines
)
-- Each file also has one row that is no record, so that a file without records is still seen.
SELECT file_id, header, record IS NOT NULL AS is_record, place,
       record[list_position(header, 'check_id')] AS check_id,
       record[list_position(header, 'status')] AS status,
       record[list_position(header, 'notes')] AS notes,
       record[list_position(header, 'dimension')] AS dimension,
       record[list_position(header, 'check_name')] AS check_name,
       record[list_position(header, 'weight')] AS weight
FROM records
