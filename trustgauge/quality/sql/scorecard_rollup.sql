-- uses: scored_profiles
SELECT CASE grouping(domain_name, criticality)
           WHEN 0 THEN 'domain_criticality' WHEN 1 THEN 'domain' WHEN 2 THEN 'criticality' ELSE 'total' END AS grain,
       domain_name, criticality, count(*) AS dataset_count, avg(dataset_score) AS mean_score,
       count(*) FILTER (dataset_status = 'Green') AS green_count,
       count(*) FILTER (dataset_status = 'Yellow') AS yellow_count,
       count(*) FILTER (dataset_status = 'Red') AS red_count,
       count(*) FILTER (monitor_count = 0) AS unmonitored_count
FROM (
    SELECT DISTINCT dataset_id, dataset_name, domain_name, criticality, dataset_score, dataset_status, monitor_count
    FROM scored_profiles
)
GROUP BY CUBE (domain_name, criticality)
HAVING count(*) > 0
