-- uses: evaluate_maturity
SELECT * FROM evaluate_maturity
