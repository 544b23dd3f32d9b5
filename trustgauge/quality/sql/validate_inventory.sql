-- uses: stage_critical_datasets
WITH entries AS (
    SELECT *, IF(trim(dataset_id, ' ') <> '', dataset_id, NULL) AS id, nullif(dataset_name, '') AS name
    FROM stage_critical_datasets
), tested AS (
    SELECT dataset_id, dataset_name, [
        IF(id IS NULL, 'missing_id', NULL),
        IF(name IS NULL, 'missing_name', NULL),
        IF(trim(domain_name, ' ') <> '', NULL, 'missing_domain'),
        IF(count(id) OVER (PARTITION BY id) > 1, 'repeated_id', NULL),
        IF(name IS NOT NULL AND count(DISTINCT id) OVER (PARTITION BY name) > 1, 'shared_name', NULL)
    ] AS problems
    FROM entries
)
SELECT dataset_id, dataset_name, problem, count(*) AS row_count
FROM (SELECT *, unnest(problems) AS problem FROM tested)
WHERE problem IS NOT NULL
GROUP BY 1, 2, 3
