-- Current delinquency history: the newest delivery per (loan_id, month_end_date).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_id, month_end_date ORDER BY load_date DESC) AS rn FROM dpd_history
) WHERE rn = 1
