-- Null count and share of every column of every feed, flagged above 5 percent.
WITH n AS (
SELECT 'customer_master' AS table_name, column_name, rows, null_count FROM (
  UNPIVOT (SELECT count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS customer_id, count(*) FILTER (WHERE cif_number IS NULL) AS cif_number, count(*) FILTER (WHERE customer_name IS NULL) AS customer_name, count(*) FILTER (WHERE dob IS NULL) AS dob, count(*) FILTER (WHERE age IS NULL) AS age, count(*) FILTER (WHERE gender IS NULL) AS gender, count(*) FILTER (WHERE marital_status IS NULL) AS marital_status, count(*) FILTER (WHERE occupation_type IS NULL) AS occupation_type, count(*) FILTER (WHERE annual_income IS NULL) AS annual_income, count(*) FILTER (WHERE city IS NULL) AS city, count(*) FILTER (WHERE state IS NULL) AS state, count(*) FILTER (WHERE pincode IS NULL) AS pincode, count(*) FILTER (WHERE pan_number IS NULL) AS pan_number, count(*) FILTER (WHERE mobile_number IS NULL) AS mobile_number, count(*) FILTER (WHERE email_id IS NULL) AS email_id, count(*) FILTER (WHERE kyc_status IS NULL) AS kyc_status, count(*) FILTER (WHERE years_at_current_residence IS NULL) AS years_at_current_residence, count(*) FILTER (WHERE own_rent_flag IS NULL) AS own_rent_flag, count(*) FILTER (WHERE load_date IS NULL) AS load_date FROM customer_master)
  ON customer_id, cif_number, customer_name, dob, age, gender, marital_status, occupation_type, annual_income, city, state, pincode, pan_number, mobile_number, email_id, kyc_status, years_at_current_residence, own_rent_flag, load_date INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'loan_master' AS table_name, column_name, rows, null_count FROM (
  UNPIVOT (SELECT count(*) AS rows, count(*) FILTER (WHERE loan_id IS NULL) AS loan_id, count(*) FILTER (WHERE customer_id IS NULL) AS customer_id, count(*) FILTER (WHERE product_code IS NULL) AS product_code, count(*) FILTER (WHERE product_description IS NULL) AS product_description, count(*) FILTER (WHERE sanction_amount IS NULL) AS sanction_amount, count(*) FILTER (WHERE interest_rate IS NULL) AS interest_rate, count(*) FILTER (WHERE tenure_months IS NULL) AS tenure_months, count(*) FILTER (WHERE emi_amount IS NULL) AS emi_amount, count(*) FILTER (WHERE loan_status IS NULL) AS loan_status, count(*) FILTER (WHERE disbursement_date IS NULL) AS disbursement_date, count(*) FILTER (WHERE maturity_date IS NULL) AS maturity_date, count(*) FILTER (WHERE branch_code IS NULL) AS branch_code, count(*) FILTER (WHERE sourcing_channel IS NULL) AS sourcing_channel, count(*) FILTER (WHERE loan_officer_id IS NULL) AS loan_officer_id, count(*) FILTER (WHERE processing_fee IS NULL) AS processing_fee, count(*) FILTER (WHERE insurance_flag IS NULL) AS insurance_flag, count(*) FILTER (WHERE load_date IS NULL) AS load_date FROM loan_master)
  ON loan_id, customer_id, product_code, product_description, sanction_amount, interest_rate, tenure_months, emi_amount, loan_status, disbursement_date, maturity_date, branch_code, sourcing_channel, loan_officer_id, processing_fee, insurance_flag, load_date INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'application_form' AS table_name, column_name, rows, null_count FROM (
  UNPIVOT (SELECT count(*) AS rows, count(*) FILTER (WHERE application_id IS NULL) AS application_id, count(*) FILTER (WHERE customer_id IS NULL) AS customer_id, count(*) FILTER (WHERE declared_income IS NULL) AS declared_income, count(*) FILTER (WHERE employment_type IS NULL) AS employment_type, count(*) FILTER (WHERE company_name IS NULL) AS company_name, count(*) FILTER (WHERE company_category IS NULL) AS company_category, count(*) FILTER (WHERE work_experience_years IS NULL) AS work_experience_years, count(*) FILTER (WHERE years_at_current_employer IS NULL) AS years_at_current_employer, count(*) FILTER (WHERE loan_purpose IS NULL) AS loan_purpose, count(*) FILTER (WHERE requested_amount IS NULL) AS requested_amount, count(*) FILTER (WHERE requested_tenure IS NULL) AS requested_tenure, count(*) FILTER (WHERE foir IS NULL) AS foir, count(*) FILTER (WHERE existing_monthly_obligations IS NULL) AS existing_monthly_obligations, count(*) FILTER (WHERE co_applicant_flag IS NULL) AS co_applicant_flag, count(*) FILTER (WHERE co_applicant_income IS NULL) AS co_applicant_income, count(*) FILTER (WHERE ltv_ratio IS NULL) AS ltv_ratio, count(*) FILTER (WHERE property_value IS NULL) AS property_value, count(*) FILTER (WHERE application_date IS NULL) AS application_date, count(*) FILTER (WHERE application_status IS NULL) AS application_status, count(*) FILTER (WHERE credit_decisioning_model IS NULL) AS credit_decisioning_model, count(*) FILTER (WHERE load_date IS NULL) AS load_date FROM application_form)
  ON application_id, customer_id, declared_income, employment_type, company_name, company_category, work_experience_years, years_at_current_employer, loan_purpose, requested_amount, requested_tenure, foir, existing_monthly_obligations, co_applicant_flag, co_applicant_income, ltv_ratio, property_value, application_date, application_status, credit_decisioning_model, load_date INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'bureau_cibil' AS table_name, column_name, rows, null_count FROM (
  UNPIVOT (SELECT count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS customer_id, count(*) FILTER (WHERE bureau_agency IS NULL) AS bureau_agency, count(*) FILTER (WHERE bureau_score IS NULL) AS bureau_score, count(*) FILTER (WHERE score_version IS NULL) AS score_version, count(*) FILTER (WHERE total_tradelines IS NULL) AS total_tradelines, count(*) FILTER (WHERE secured_tradelines IS NULL) AS secured_tradelines, count(*) FILTER (WHERE unsecured_tradelines IS NULL) AS unsecured_tradelines, count(*) FILTER (WHERE credit_card_tradelines IS NULL) AS credit_card_tradelines, count(*) FILTER (WHERE total_outstanding IS NULL) AS total_outstanding, count(*) FILTER (WHERE total_sanctioned_limit IS NULL) AS total_sanctioned_limit, count(*) FILTER (WHERE credit_utilisation_pct IS NULL) AS credit_utilisation_pct, count(*) FILTER (WHERE recent_enquiries_3m IS NULL) AS recent_enquiries_3m, count(*) FILTER (WHERE recent_enquiries_6m IS NULL) AS recent_enquiries_6m, count(*) FILTER (WHERE max_dpd_12m IS NULL) AS max_dpd_12m, count(*) FILTER (WHERE max_dpd_24m IS NULL) AS max_dpd_24m, count(*) FILTER (WHERE number_of_defaults IS NULL) AS number_of_defaults, count(*) FILTER (WHERE oldest_account_vintage_months IS NULL) AS oldest_account_vintage_months, count(*) FILTER (WHERE written_off_accounts IS NULL) AS written_off_accounts, count(*) FILTER (WHERE suit_filed_flag IS NULL) AS suit_filed_flag, count(*) FILTER (WHERE wilful_default_flag IS NULL) AS wilful_default_flag, count(*) FILTER (WHERE bureau_pull_date IS NULL) AS bureau_pull_date, count(*) FILTER (WHERE load_date IS NULL) AS load_date FROM bureau_cibil)
  ON customer_id, bureau_agency, bureau_score, score_version, total_tradelines, secured_tradelines, unsecured_tradelines, credit_card_tradelines, total_outstanding, total_sanctioned_limit, credit_utilisation_pct, recent_enquiries_3m, recent_enquiries_6m, max_dpd_12m, max_dpd_24m, number_of_defaults, oldest_account_vintage_months, written_off_accounts, suit_filed_flag, wilful_default_flag, bureau_pull_date, load_date INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'bureau_refresh' AS table_name, column_name, rows, null_count FROM (
  UNPIVOT (SELECT count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS customer_id, count(*) FILTER (WHERE bureau_agency IS NULL) AS bureau_agency, count(*) FILTER (WHERE refresh_cycle IS NULL) AS refresh_cycle, count(*) FILTER (WHERE bureau_score IS NULL) AS bureau_score, count(*) FILTER (WHERE score_delta_vs_previous IS NULL) AS score_delta_vs_previous, count(*) FILTER (WHERE total_tradelines IS NULL) AS total_tradelines, count(*) FILTER (WHERE secured_tradelines IS NULL) AS secured_tradelines, count(*) FILTER (WHERE unsecured_tradelines IS NULL) AS unsecured_tradelines, count(*) FILTER (WHERE total_outstanding IS NULL) AS total_outstanding, count(*) FILTER (WHERE recent_enquiries_3m IS NULL) AS recent_enquiries_3m, count(*) FILTER (WHERE max_dpd_12m IS NULL) AS max_dpd_12m, count(*) FILTER (WHERE number_of_defaults IS NULL) AS number_of_defaults, count(*) FILTER (WHERE credit_utilisation_pct IS NULL) AS credit_utilisation_pct, count(*) FILTER (WHERE new_accounts_opened_3m IS NULL) AS new_accounts_opened_3m, count(*) FILTER (WHERE bureau_pull_date IS NULL) AS bureau_pull_date, count(*) FILTER (WHERE load_date IS NULL) AS load_date FROM bureau_refresh)
  ON customer_id, bureau_agency, refresh_cycle, bureau_score, score_delta_vs_previous, total_tradelines, secured_tradelines, unsecured_tradelines, total_outstanding, recent_enquiries_3m, max_dpd_12m, number_of_defaults, credit_utilisation_pct, new_accounts_opened_3m, bureau_pull_date, load_date INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'dpd_history' AS table_name, column_name, rows, null_count FROM (
  UNPIVOT (SELECT count(*) AS rows, count(*) FILTER (WHERE loan_id IS NULL) AS loan_id, count(*) FILTER (WHERE month_end_date IS NULL) AS month_end_date, count(*) FILTER (WHERE dpd IS NULL) AS dpd, count(*) FILTER (WHERE overdue_amount IS NULL) AS overdue_amount, count(*) FILTER (WHERE emi_due IS NULL) AS emi_due, count(*) FILTER (WHERE bounce_flag IS NULL) AS bounce_flag, count(*) FILTER (WHERE asset_class IS NULL) AS asset_class, count(*) FILTER (WHERE mob IS NULL) AS mob, count(*) FILTER (WHERE load_date IS NULL) AS load_date FROM dpd_history)
  ON loan_id, month_end_date, dpd, overdue_amount, emi_due, bounce_flag, asset_class, mob, load_date INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'account_portfolio_monthly' AS table_name, column_name, rows, null_count FROM (
  UNPIVOT (SELECT count(*) AS rows, count(*) FILTER (WHERE loan_id IS NULL) AS loan_id, count(*) FILTER (WHERE month_end_date IS NULL) AS month_end_date, count(*) FILTER (WHERE outstanding_principal IS NULL) AS outstanding_principal, count(*) FILTER (WHERE accrued_interest IS NULL) AS accrued_interest, count(*) FILTER (WHERE dpd IS NULL) AS dpd, count(*) FILTER (WHERE asset_class IS NULL) AS asset_class, count(*) FILTER (WHERE provision_amount IS NULL) AS provision_amount, count(*) FILTER (WHERE write_off_flag IS NULL) AS write_off_flag, count(*) FILTER (WHERE npa_classification_date IS NULL) AS npa_classification_date, count(*) FILTER (WHERE load_date IS NULL) AS load_date FROM account_portfolio_monthly)
  ON loan_id, month_end_date, outstanding_principal, accrued_interest, dpd, asset_class, provision_amount, write_off_flag, npa_classification_date, load_date INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'repayment_transactions' AS table_name, column_name, rows, null_count FROM (
  UNPIVOT (SELECT count(*) AS rows, count(*) FILTER (WHERE txn_id IS NULL) AS txn_id, count(*) FILTER (WHERE loan_id IS NULL) AS loan_id, count(*) FILTER (WHERE txn_date IS NULL) AS txn_date, count(*) FILTER (WHERE txn_amount IS NULL) AS txn_amount, count(*) FILTER (WHERE txn_type IS NULL) AS txn_type, count(*) FILTER (WHERE payment_mode IS NULL) AS payment_mode, count(*) FILTER (WHERE instrument_no IS NULL) AS instrument_no, count(*) FILTER (WHERE bounce_flag IS NULL) AS bounce_flag, count(*) FILTER (WHERE bounce_reason IS NULL) AS bounce_reason, count(*) FILTER (WHERE penal_interest_levied IS NULL) AS penal_interest_levied, count(*) FILTER (WHERE utr_number IS NULL) AS utr_number, count(*) FILTER (WHERE load_date IS NULL) AS load_date FROM repayment_transactions)
  ON txn_id, loan_id, txn_date, txn_amount, txn_type, payment_mode, instrument_no, bounce_flag, bounce_reason, penal_interest_levied, utr_number, load_date INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'bank_statement' AS table_name, column_name, rows, null_count FROM (
  UNPIVOT (SELECT count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS customer_id, count(*) FILTER (WHERE avg_monthly_credit IS NULL) AS avg_monthly_credit, count(*) FILTER (WHERE avg_monthly_debit IS NULL) AS avg_monthly_debit, count(*) FILTER (WHERE avg_eod_balance IS NULL) AS avg_eod_balance, count(*) FILTER (WHERE min_balance IS NULL) AS min_balance, count(*) FILTER (WHERE max_balance IS NULL) AS max_balance, count(*) FILTER (WHERE emi_bounce_count IS NULL) AS emi_bounce_count, count(*) FILTER (WHERE salary_credit_count IS NULL) AS salary_credit_count, count(*) FILTER (WHERE salary_flag IS NULL) AS salary_flag, count(*) FILTER (WHERE inward_cheque_bounce_count IS NULL) AS inward_cheque_bounce_count, count(*) FILTER (WHERE outward_cheque_bounce_count IS NULL) AS outward_cheque_bounce_count, count(*) FILTER (WHERE avg_monthly_emi_outflow IS NULL) AS avg_monthly_emi_outflow, count(*) FILTER (WHERE cash_withdrawal_pct IS NULL) AS cash_withdrawal_pct, count(*) FILTER (WHERE upi_txn_count_monthly IS NULL) AS upi_txn_count_monthly, count(*) FILTER (WHERE international_txn_flag IS NULL) AS international_txn_flag, count(*) FILTER (WHERE gaming_txn_flag IS NULL) AS gaming_txn_flag, count(*) FILTER (WHERE casino_txn_flag IS NULL) AS casino_txn_flag, count(*) FILTER (WHERE credit_card_payment_flag IS NULL) AS credit_card_payment_flag, count(*) FILTER (WHERE statement_start_date IS NULL) AS statement_start_date, count(*) FILTER (WHERE statement_end_date IS NULL) AS statement_end_date, count(*) FILTER (WHERE bank_name IS NULL) AS bank_name, count(*) FILTER (WHERE account_type IS NULL) AS account_type, count(*) FILTER (WHERE load_date IS NULL) AS load_date FROM bank_statement)
  ON customer_id, avg_monthly_credit, avg_monthly_debit, avg_eod_balance, min_balance, max_balance, emi_bounce_count, salary_credit_count, salary_flag, inward_cheque_bounce_count, outward_cheque_bounce_count, avg_monthly_emi_outflow, cash_withdrawal_pct, upi_txn_count_monthly, international_txn_flag, gaming_txn_flag, casino_txn_flag, credit_card_payment_flag, statement_start_date, statement_end_date, bank_name, account_type, load_date INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'income_documents' AS table_name, column_name, rows, null_count FROM (
  UNPIVOT (SELECT count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS customer_id, count(*) FILTER (WHERE declared_income IS NULL) AS declared_income, count(*) FILTER (WHERE verified_income IS NULL) AS verified_income, count(*) FILTER (WHERE income_deviation_pct IS NULL) AS income_deviation_pct, count(*) FILTER (WHERE document_type IS NULL) AS document_type, count(*) FILTER (WHERE document_source IS NULL) AS document_source, count(*) FILTER (WHERE mismatch_flag IS NULL) AS mismatch_flag, count(*) FILTER (WHERE mismatch_severity IS NULL) AS mismatch_severity, count(*) FILTER (WHERE itr_assessed_income IS NULL) AS itr_assessed_income, count(*) FILTER (WHERE gst_turnover IS NULL) AS gst_turnover, count(*) FILTER (WHERE form26as_tds_amount IS NULL) AS form26as_tds_amount, count(*) FILTER (WHERE verification_status IS NULL) AS verification_status, count(*) FILTER (WHERE verification_date IS NULL) AS verification_date, count(*) FILTER (WHERE verifier_agency IS NULL) AS verifier_agency, count(*) FILTER (WHERE load_date IS NULL) AS load_date FROM income_documents)
  ON customer_id, declared_income, verified_income, income_deviation_pct, document_type, document_source, mismatch_flag, mismatch_severity, itr_assessed_income, gst_turnover, form26as_tds_amount, verification_status, verification_date, verifier_agency, load_date INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'settlement_cases' AS table_name, column_name, rows, null_count FROM (
  UNPIVOT (SELECT count(*) AS rows, count(*) FILTER (WHERE loan_id IS NULL) AS loan_id, count(*) FILTER (WHERE settlement_date IS NULL) AS settlement_date, count(*) FILTER (WHERE outstanding_at_settlement IS NULL) AS outstanding_at_settlement, count(*) FILTER (WHERE settlement_amount IS NULL) AS settlement_amount, count(*) FILTER (WHERE waiver_amount IS NULL) AS waiver_amount, count(*) FILTER (WHERE waiver_percentage IS NULL) AS waiver_percentage, count(*) FILTER (WHERE settlement_type IS NULL) AS settlement_type, count(*) FILTER (WHERE sanctioned_by IS NULL) AS sanctioned_by, count(*) FILTER (WHERE first_payment_date IS NULL) AS first_payment_date, count(*) FILTER (WHERE noc_issued_flag IS NULL) AS noc_issued_flag, count(*) FILTER (WHERE load_date IS NULL) AS load_date FROM settlement_cases)
  ON loan_id, settlement_date, outstanding_at_settlement, settlement_amount, waiver_amount, waiver_percentage, settlement_type, sanctioned_by, first_payment_date, noc_issued_flag, load_date INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'write_off_data' AS table_name, column_name, rows, null_count FROM (
  UNPIVOT (SELECT count(*) AS rows, count(*) FILTER (WHERE loan_id IS NULL) AS loan_id, count(*) FILTER (WHERE writeoff_date IS NULL) AS writeoff_date, count(*) FILTER (WHERE writeoff_amount IS NULL) AS writeoff_amount, count(*) FILTER (WHERE writeoff_type IS NULL) AS writeoff_type, count(*) FILTER (WHERE npa_date IS NULL) AS npa_date, count(*) FILTER (WHERE dpd_at_writeoff IS NULL) AS dpd_at_writeoff, count(*) FILTER (WHERE recovery_amount IS NULL) AS recovery_amount, count(*) FILTER (WHERE recovery_date IS NULL) AS recovery_date, count(*) FILTER (WHERE recovery_channel IS NULL) AS recovery_channel, count(*) FILTER (WHERE arc_pool_name IS NULL) AS arc_pool_name, count(*) FILTER (WHERE load_date IS NULL) AS load_date FROM write_off_data)
  ON loan_id, writeoff_date, writeoff_amount, writeoff_type, npa_date, dpd_at_writeoff, recovery_amount, recovery_date, recovery_channel, arc_pool_name, load_date INTO NAME column_name VALUE null_count)
)
SELECT table_name, column_name, rows, null_count,
  round(100.0 * null_count / rows, 2) AS null_pct, null_count * 100 > rows * 5 AS above_cutoff
FROM n
