-- uses: checks_with_status
SELECT check_id, dimension, weight,
       count(*) FILTER (status = 'Pass') AS pass_count, count(*) FILTER (status = 'Partial') AS partial_count,
       count(*) FILTER (status = 'Fail') AS fail_count, count(*) FILTER (status = 'Unknown') AS unknown_count,
       count(*) - pass_count - partial_count - fail_count - unknown_count AS other_count,
       count(*) FILTER (inherited) AS inherited_count,
       weight * (count(*) - pass_count - partial_count / 2) AS points_lost
FROM checks_with_status
GROUP BY 1, 2, 3
