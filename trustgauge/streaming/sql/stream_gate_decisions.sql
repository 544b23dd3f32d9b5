-- uses: gate_decision
SELECT * FROM gate_decision
