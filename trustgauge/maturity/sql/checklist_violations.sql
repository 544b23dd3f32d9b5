-- uses: csv_records, validate_checklists
WITH fields AS (
    SELECT file_id, place, unnest(['check_id', 'dimension', 'check_name', 'weight']) AS field,
           unnest([check_id, dimension, check_name, weight]) AS cell
    FROM csv_records
    WHERE is_record AND file_id IN (SELECT file_id FROM validate_checklists)
)
SELECT file_id, 'required' AS rule, printf('record %d lacks %s', place, field) AS detail
FROM fields
WHERE IF(field = 'weight', regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
         regexp_matches(cell, '[^\t-\r\x85\pZ]')) IS NOT TRUE
UNION ALL
SELECT file_id, 'unique', unnest(repeated_ids) || ' is repeated' FROM validate_checklists
UNION ALL
SELECT file_id, 'weight_total', printf('the weights total %.2f', weight_sum)
FROM validate_checklists
WHERE trunc(weight_sum) <> 100
