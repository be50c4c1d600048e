-- Rows and distinct ids of each child column without a parent row.
SELECT 'loan_master' AS child_table, 'customer_id' AS child_column, 'customer_master' AS parent_table,
  (SELECT count(*) FROM loan_master) AS child_rows,
  (SELECT count(*) FROM loan_master WHERE customer_id IS NULL) AS null_rows,
  (SELECT count(*) FROM loan_master x WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL)) AS orphan_rows,
  (SELECT count(DISTINCT x.customer_id) FROM loan_master x WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL)) AS orphan_ids
UNION ALL
SELECT 'application_form' AS child_table, 'customer_id' AS child_column, 'customer_master' AS parent_table,
  (SELECT count(*) FROM application_form) AS child_rows,
  (SELECT count(*) FROM application_form WHERE customer_id IS NULL) AS null_rows,
  (SELECT count(*) FROM application_form x WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL)) AS orphan_rows,
  (SELECT count(DISTINCT x.customer_id) FROM application_form x WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL)) AS orphan_ids
UNION ALL
SELECT 'bureau_cibil' AS child_table, 'customer_id' AS child_column, 'customer_master' AS parent_table,
  (SELECT count(*) FROM bureau_cibil) AS child_rows,
  (SELECT count(*) FROM bureau_cibil WHERE customer_id IS NULL) AS null_rows,
  (SELECT count(*) FROM bureau_cibil x WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL)) AS orphan_rows,
  (SELECT count(DISTINCT x.customer_id) FROM bureau_cibil x WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL)) AS orphan_ids
UNION ALL
SELECT 'bureau_refresh' AS child_table, 'customer_id' AS child_column, 'customer_master' AS parent_table,
  (SELECT count(*) FROM bureau_refresh) AS child_rows,
  (SELECT count(*) FROM bureau_refresh WHERE customer_id IS NULL) AS null_rows,
  (SELECT count(*) FROM bureau_refresh x WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL)) AS orphan_rows,
  (SELECT count(DISTINCT x.customer_id) FROM bureau_refresh x WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL)) AS orphan_ids
UNION ALL
SELECT 'bank_statement' AS child_table, 'customer_id' AS child_column, 'customer_master' AS parent_table,
  (SELECT count(*) FROM bank_statement) AS child_rows,
  (SELECT count(*) FROM bank_statement WHERE customer_id IS NULL) AS null_rows,
  (SELECT count(*) FROM bank_statement x WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL)) AS orphan_rows,
  (SELECT count(DISTINCT x.customer_id) FROM bank_statement x WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL)) AS orphan_ids
UNION ALL
SELECT 'income_documents' AS child_table, 'customer_id' AS child_column, 'customer_master' AS parent_table,
  (SELECT count(*) FROM income_documents) AS child_rows,
  (SELECT count(*) FROM income_documents WHERE customer_id IS NULL) AS null_rows,
  (SELECT count(*) FROM income_documents x WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL)) AS orphan_rows,
  (SELECT count(DISTINCT x.customer_id) FROM income_documents x WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL)) AS orphan_ids
UNION ALL
SELECT 'dpd_history' AS child_table, 'loan_id' AS child_column, 'loan_master' AS parent_table,
  (SELECT count(*) FROM dpd_history) AS child_rows,
  (SELECT count(*) FROM dpd_history WHERE loan_id IS NULL) AS null_rows,
  (SELECT count(*) FROM dpd_history x WHERE x.loan_id IS NOT NULL AND x.loan_id NOT IN (SELECT loan_id FROM loan_master WHERE loan_id IS NOT NULL)) AS orphan_rows,
  (SELECT count(DISTINCT x.loan_id) FROM dpd_history x WHERE x.loan_id IS NOT NULL AND x.loan_id NOT IN (SELECT loan_id FROM loan_master WHERE loan_id IS NOT NULL)) AS orphan_ids
UNION ALL
SELECT 'account_portfolio_monthly' AS child_table, 'loan_id' AS child_column, 'loan_master' AS parent_table,
  (SELECT count(*) FROM account_portfolio_monthly) AS child_rows,
  (SELECT count(*) FROM account_portfolio_monthly WHERE loan_id IS NULL) AS null_rows,
  (SELECT count(*) FROM account_portfolio_monthly x WHERE x.loan_id IS NOT NULL AND x.loan_id NOT IN (SELECT loan_id FROM loan_master WHERE loan_id IS NOT NULL)) AS orphan_rows,
  (SELECT count(DISTINCT x.loan_id) FROM account_portfolio_monthly x WHERE x.loan_id IS NOT NULL AND x.loan_id NOT IN (SELECT loan_id FROM loan_master WHERE loan_id IS NOT NULL)) AS orphan_ids
UNION ALL
SELECT 'repayment_transactions' AS child_table, 'loan_id' AS child_column, 'loan_master' AS parent_table,
  (SELECT count(*) FROM repayment_transactions) AS child_rows,
  (SELECT count(*) FROM repayment_transactions WHERE loan_id IS NULL) AS null_rows,
  (SELECT count(*) FROM repayment_transactions x WHERE x.loan_id IS NOT NULL AND x.loan_id NOT IN (SELECT loan_id FROM loan_master WHERE loan_id IS NOT NULL)) AS orphan_rows,
  (SELECT count(DISTINCT x.loan_id) FROM repayment_transactions x WHERE x.loan_id IS NOT NULL AND x.loan_id NOT IN (SELECT loan_id FROM loan_master WHERE loan_id IS NOT NULL)) AS orphan_ids
UNION ALL
SELECT 'settlement_cases' AS child_table, 'loan_id' AS child_column, 'loan_master' AS parent_table,
  (SELECT count(*) FROM settlement_cases) AS child_rows,
  (SELECT count(*) FROM settlement_cases WHERE loan_id IS NULL) AS null_rows,
  (SELECT count(*) FROM settlement_cases x WHERE x.loan_id IS NOT NULL AND x.loan_id NOT IN (SELECT loan_id FROM loan_master WHERE loan_id IS NOT NULL)) AS orphan_rows,
  (SELECT count(DISTINCT x.loan_id) FROM settlement_cases x WHERE x.loan_id IS NOT NULL AND x.loan_id NOT IN (SELECT loan_id FROM loan_master WHERE loan_id IS NOT NULL)) AS orphan_ids
UNION ALL
SELECT 'write_off_data' AS child_table, 'loan_id' AS child_column, 'loan_master' AS parent_table,
  (SELECT count(*) FROM write_off_data) AS child_rows,
  (SELECT count(*) FROM write_off_data WHERE loan_id IS NULL) AS null_rows,
  (SELECT count(*) FROM write_off_data x WHERE x.loan_id IS NOT NULL AND x.loan_id NOT IN (SELECT loan_id FROM loan_master WHERE loan_id IS NOT NULL)) AS orphan_rows,
  (SELECT count(DISTINCT x.loan_id) FROM write_off_data x WHERE x.loan_id IS NOT NULL AND x.loan_id NOT IN (SELECT loan_id FROM loan_master WHERE loan_id IS NOT NULL)) AS orphan_ids
