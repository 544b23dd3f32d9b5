-- uses: lineage_paths, active_datasets, stage_monitors
SELECT src AS dataset_name, count(*) FILTER (hops = 1) AS direct_count, count(*) AS downstream_count,
       count(*) FILTER (dst IN (SELECT d.dataset_name FROM active_datasets d)) AS critical_count,
       max(hops) AS max_hops,
       EXISTS (SELECT 1 FROM stage_monitors m WHERE m.dataset_name = src) AS monitored
FROM lineage_paths
GROUP BY src
