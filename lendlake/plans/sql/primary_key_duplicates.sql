-- Declared primary key check of every feed.
WITH k AS (
SELECT 'customer_master' AS table_name, ['customer_id'] AS key_columns,
  (SELECT count(*) FROM customer_master) AS rows,
  (SELECT count(*) FROM customer_master WHERE customer_id IS NULL) AS null_key_rows,
  (SELECT count(*) FROM (SELECT customer_id FROM customer_master WHERE NOT (customer_id IS NULL) GROUP BY ALL)) AS distinct_keys,
  (SELECT count(*) FROM (SELECT customer_id FROM customer_master WHERE NOT (customer_id IS NULL) GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'loan_master' AS table_name, ['loan_id'] AS key_columns,
  (SELECT count(*) FROM loan_master) AS rows,
  (SELECT count(*) FROM loan_master WHERE loan_id IS NULL) AS null_key_rows,
  (SELECT count(*) FROM (SELECT loan_id FROM loan_master WHERE NOT (loan_id IS NULL) GROUP BY ALL)) AS distinct_keys,
  (SELECT count(*) FROM (SELECT loan_id FROM loan_master WHERE NOT (loan_id IS NULL) GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'application_form' AS table_name, ['application_id'] AS key_columns,
  (SELECT count(*) FROM application_form) AS rows,
  (SELECT count(*) FROM application_form WHERE application_id IS NULL) AS null_key_rows,
  (SELECT count(*) FROM (SELECT application_id FROM application_form WHERE NOT (application_id IS NULL) GROUP BY ALL)) AS distinct_keys,
  (SELECT count(*) FROM (SELECT application_id FROM application_form WHERE NOT (application_id IS NULL) GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'bureau_cibil' AS table_name, ['customer_id', 'bureau_agency'] AS key_columns,
  (SELECT count(*) FROM bureau_cibil) AS rows,
  (SELECT count(*) FROM bureau_cibil WHERE customer_id IS NULL OR bureau_agency IS NULL) AS null_key_rows,
  (SELECT count(*) FROM (SELECT customer_id, bureau_agency FROM bureau_cibil WHERE NOT (customer_id IS NULL OR bureau_agency IS NULL) GROUP BY ALL)) AS distinct_keys,
  (SELECT count(*) FROM (SELECT customer_id, bureau_agency FROM bureau_cibil WHERE NOT (customer_id IS NULL OR bureau_agency IS NULL) GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'bureau_refresh' AS table_name, ['customer_id', 'bureau_agency', 'refresh_cycle'] AS key_columns,
  (SELECT count(*) FROM bureau_refresh) AS rows,
  (SELECT count(*) FROM bureau_refresh WHERE customer_id IS NULL OR bureau_agency IS NULL OR refresh_cycle IS NULL) AS null_key_rows,
  (SELECT count(*) FROM (SELECT customer_id, bureau_agency, refresh_cycle FROM bureau_refresh WHERE NOT (customer_id IS NULL OR bureau_agency IS NULL OR refresh_cycle IS NULL) GROUP BY ALL)) AS distinct_keys,
  (SELECT count(*) FROM (SELECT customer_id, bureau_agency, refresh_cycle FROM bureau_refresh WHERE NOT (customer_id IS NULL OR bureau_agency IS NULL OR refresh_cycle IS NULL) GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'dpd_history' AS table_name, ['loan_id', 'month_end_date'] AS key_columns,
  (SELECT count(*) FROM dpd_history) AS rows,
  (SELECT count(*) FROM dpd_history WHERE loan_id IS NULL OR month_end_date IS NULL) AS null_key_rows,
  (SELECT count(*) FROM (SELECT loan_id, month_end_date FROM dpd_history WHERE NOT (loan_id IS NULL OR month_end_date IS NULL) GROUP BY ALL)) AS distinct_keys,
  (SELECT count(*) FROM (SELECT loan_id, month_end_date FROM dpd_history WHERE NOT (loan_id IS NULL OR month_end_date IS NULL) GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'account_portfolio_monthly' AS table_name, ['loan_id', 'month_end_date'] AS key_columns,
  (SELECT count(*) FROM account_portfolio_monthly) AS rows,
  (SELECT count(*) FROM account_portfolio_monthly WHERE loan_id IS NULL OR month_end_date IS NULL) AS null_key_rows,
  (SELECT count(*) FROM (SELECT loan_id, month_end_date FROM account_portfolio_monthly WHERE NOT (loan_id IS NULL OR month_end_date IS NULL) GROUP BY ALL)) AS distinct_keys,
  (SELECT count(*) FROM (SELECT loan_id, month_end_date FROM account_portfolio_monthly WHERE NOT (loan_id IS NULL OR month_end_date IS NULL) GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'repayment_transactions' AS table_name, ['txn_id'] AS key_columns,
  (SELECT count(*) FROM repayment_transactions) AS rows,
  (SELECT count(*) FROM repayment_transactions WHERE txn_id IS NULL) AS null_key_rows,
  (SELECT count(*) FROM (SELECT txn_id FROM repayment_transactions WHERE NOT (txn_id IS NULL) GROUP BY ALL)) AS distinct_keys,
  (SELECT count(*) FROM (SELECT txn_id FROM repayment_transactions WHERE NOT (txn_id IS NULL) GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'bank_statement' AS table_name, ['customer_id'] AS key_columns,
  (SELECT count(*) FROM bank_statement) AS rows,
  (SELECT count(*) FROM bank_statement WHERE customer_id IS NULL) AS null_key_rows,
  (SELECT count(*) FROM (SELECT customer_id FROM bank_statement WHERE NOT (customer_id IS NULL) GROUP BY ALL)) AS distinct_keys,
  (SELECT count(*) FROM (SELECT customer_id FROM bank_statement WHERE NOT (customer_id IS NULL) GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'income_documents' AS table_name, ['customer_id'] AS key_columns,
  (SELECT count(*) FROM income_documents) AS rows,
  (SELECT count(*) FROM income_documents WHERE customer_id IS NULL) AS null_key_rows,
  (SELECT count(*) FROM (SELECT customer_id FROM income_documents WHERE NOT (customer_id IS NULL) GROUP BY ALL)) AS distinct_keys,
  (SELECT count(*) FROM (SELECT customer_id FROM income_documents WHERE NOT (customer_id IS NULL) GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'settlement_cases' AS table_name, ['loan_id'] AS key_columns,
  (SELECT count(*) FROM settlement_cases) AS rows,
  (SELECT count(*) FROM settlement_cases WHERE loan_id IS NULL) AS null_key_rows,
  (SELECT count(*) FROM (SELECT loan_id FROM settlement_cases WHERE NOT (loan_id IS NULL) GROUP BY ALL)) AS distinct_keys,
  (SELECT count(*) FROM (SELECT loan_id FROM settlement_cases WHERE NOT (loan_id IS NULL) GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys
UNION ALL
SELECT 'write_off_data' AS table_name, ['loan_id'] AS key_columns,
  (SELECT count(*) FROM write_off_data) AS rows,
  (SELECT count(*) FROM write_off_data WHERE loan_id IS NULL) AS null_key_rows,
  (SELECT count(*) FROM (SELECT loan_id FROM write_off_data WHERE NOT (loan_id IS NULL) GROUP BY ALL)) AS distinct_keys,
  (SELECT count(*) FROM (SELECT loan_id FROM write_off_data WHERE NOT (loan_id IS NULL) GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys
)
SELECT *, rows - null_key_rows - distinct_keys AS excess_rows FROM k
