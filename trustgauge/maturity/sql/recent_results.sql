-- uses: evaluate_maturity
SELECT env, (row_number() OVER (PARTITION BY env ORDER BY collected_at DESC, request_id DESC))::INT AS recency,
       * EXCLUDE (env, details_json)
FROM evaluate_maturity
QUALIFY recency <= 20
