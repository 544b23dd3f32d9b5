SELECT (row_number() OVER (ORDER BY check_id))::INT AS ordinal, check_id, dimension, check_name, weight, pass_criteria,
       TIMESTAMPTZ '2024-01-31 00:00:00+00' AS updated_at
FROM check_definitions
