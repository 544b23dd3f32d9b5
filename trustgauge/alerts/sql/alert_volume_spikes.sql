-- uses: active_datasets, stage_alerts
WITH members AS (
    SELECT DISTINCT domain_name, dataset_name FROM active_datasets WHERE dataset_name IS NOT NULL
), days AS (
    SELECT domain_name, DATE '2023-12-16' + unnest(range(47))::INT AS alert_date
    FROM (SELECT DISTINCT domain_name FROM members)
)
SELECT d.domain_name, d.alert_date, count(*) FILTER (a.alert_date = d.alert_date) AS alert_count,
       count(*) FILTER (d.alert_date - a.alert_date BETWEEN 1 AND 14) / 14 AS baseline,
       alert_count >= 10 AND alert_count > 2 * baseline AS is_spike
FROM days d
LEFT JOIN (SELECT domain_name, alert_date FROM members JOIN stage_alerts USING (dataset_name)) a
  ON a.domain_name IS NOT DISTINCT FROM d.domain_name
GROUP BY 1, 2
