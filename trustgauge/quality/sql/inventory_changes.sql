-- uses: stage_critical_datasets, proposed_inventory
WITH entries AS (
    SELECT true AS is_old, * EXCLUDE (ingested_at) FROM stage_critical_datasets
    UNION ALL SELECT false, * FROM proposed_inventory
), fields AS (
    SELECT dataset_id, field, list_sort(list(DISTINCT value) FILTER (is_old)) AS old_values,
           list_sort(list(DISTINCT value) FILTER (NOT is_old)) AS new_values
    FROM (SELECT is_old, COLUMNS(* EXCLUDE (is_old))::VARCHAR FROM entries WHERE dataset_id IS NOT NULL)
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (is_old, dataset_id))))
    GROUP BY 1, 2
)
SELECT dataset_id, change_kind, IF(change_kind = 'changed', list(field ORDER BY field), []) AS changed_fields
FROM (
    SELECT *, CASE WHEN old_values IS NULL THEN 'added' WHEN new_values IS NULL THEN 'removed' ELSE 'changed' END
                  AS change_kind
    FROM fields
    WHERE old_values IS DISTINCT FROM new_values
)
GROUP BY 1, 2
