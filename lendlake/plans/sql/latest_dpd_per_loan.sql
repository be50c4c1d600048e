-- Latest reported month per loan, newest delivery of that month.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY month_end_date DESC, load_date DESC) AS rn
  FROM dpd_history
) WHERE rn = 1
