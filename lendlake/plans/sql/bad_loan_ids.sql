-- Settled or written-off loans, each once.
WITH ids AS (SELECT loan_id FROM settlement_cases UNION SELECT loan_id FROM write_off_data)
SELECT loan_id,
  loan_id IN (SELECT loan_id FROM settlement_cases) AS settled,
  loan_id IN (SELECT loan_id FROM write_off_data) AS written_off
FROM ids WHERE loan_id IS NOT NULL
