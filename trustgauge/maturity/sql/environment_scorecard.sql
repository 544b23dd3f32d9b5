-- uses: checks_with_status
SELECT env, sum(weight * CASE status WHEN 'Pass' THEN 1 WHEN 'Partial' THEN 0.5 ELSE 0 END)::DOUBLE AS total_score,
       IF(bool_or(dimension = 'Security' AND status = 'Fail'), 'Not Ready', 'Ready') AS overall_status,
       count(*) FILTER (status = 'Unknown') AS unknown_count,
       rank() OVER (ORDER BY total_score DESC) AS score_rank
FROM checks_with_status
GROUP BY 1
