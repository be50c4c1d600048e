-- Most recent transaction per loan; a null date counts as latest; ties go to the larger txn_id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY txn_date DESC NULLS FIRST, txn_id DESC) AS rn
  FROM repayment_transactions
) WHERE rn = 1
