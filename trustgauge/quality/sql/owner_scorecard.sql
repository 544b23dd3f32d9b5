-- uses: scored_profiles
SELECT owner_role, person, count(*) AS dataset_count, avg(dataset_score) AS mean_score,
       min(dataset_score) AS lowest_score, count(*) FILTER (dataset_status = 'Red') AS red_count
FROM (
    SELECT 'business' AS owner_role, nullif(lower(trim(business_owner, ' ')), '') AS person,
           dataset_id, dataset_name, domain_name, dataset_score, dataset_status
    FROM scored_profiles
    UNION
    SELECT 'technical', nullif(lower(trim(technical_owner, ' ')), ''),
           dataset_id, dataset_name, domain_name, dataset_score, dataset_status
    FROM scored_profiles
)
GROUP BY 1, 2
