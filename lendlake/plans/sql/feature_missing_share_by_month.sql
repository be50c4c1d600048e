WITH loans AS (
  SELECT * FROM loan_master QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY load_date DESC) = 1
),
pulls AS (
  SELECT * FROM bureau_cibil WHERE upper(trim(bureau_agency)) = 'CIBIL'
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY bureau_pull_date DESC NULLS LAST, load_date DESC, bureau_score DESC NULLS LAST) = 1
),
applications AS (
  SELECT * FROM application_form
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY application_date DESC NULLS FIRST, application_id DESC) = 1
),
statements AS (
  SELECT * FROM bank_statement
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY statement_end_date DESC, load_date DESC, avg_monthly_credit DESC NULLS LAST) = 1
),
months AS (
  SELECT * FROM dpd_history QUALIFY row_number() OVER (PARTITION BY loan_id, month_end_date ORDER BY load_date DESC) = 1
),
history AS (
  SELECT loan_id, max(dpd) AS dpd, max(overdue_amount) AS overdue_amount, max(bounce_flag) AS bounce_flag, max(asset_class) AS asset_class, max(mob) AS mob
  FROM months GROUP BY loan_id
)
SELECT disbursement_month, 'loan_master' AS source_table, input, loans, loans - present AS missing, (loans - present) / loans AS missing_share FROM (
  UNPIVOT (
    SELECT CAST(date_trunc('month', l.disbursement_date) AS DATE) AS disbursement_month, count(*) AS loans,
           count(r.sanction_amount) AS sanction_amount, count(r.interest_rate) AS interest_rate, count(r.tenure_months) AS tenure_months
    FROM loans l LEFT JOIN loans r ON r.loan_id = l.loan_id GROUP BY 1)
  ON COLUMNS(* EXCLUDE (disbursement_month, loans)) INTO NAME input VALUE present)
UNION ALL
SELECT disbursement_month, 'bureau_cibil' AS source_table, input, loans, loans - present AS missing, (loans - present) / loans AS missing_share FROM (
  UNPIVOT (
    SELECT CAST(date_trunc('month', l.disbursement_date) AS DATE) AS disbursement_month, count(*) AS loans,
           count(r.bureau_score) AS bureau_score, count(r.total_tradelines) AS total_tradelines,
           count(r.secured_tradelines) AS secured_tradelines, count(r.unsecured_tradelines) AS unsecured_tradelines,
           count(r.credit_card_tradelines) AS credit_card_tradelines, count(r.total_outstanding) AS total_outstanding,
           count(r.total_sanctioned_limit) AS total_sanctioned_limit, count(r.credit_utilisation_pct) AS credit_utilisation_pct,
           count(r.recent_enquiries_3m) AS recent_enquiries_3m, count(r.recent_enquiries_6m) AS recent_enquiries_6m,
           count(r.max_dpd_12m) AS max_dpd_12m, count(r.max_dpd_24m) AS max_dpd_24m, count(r.number_of_defaults) AS number_of_defaults,
           count(r.oldest_account_vintage_months) AS oldest_account_vintage_months, count(r.written_off_accounts) AS written_off_accounts,
           count(r.suit_filed_flag) AS suit_filed_flag, count(r.wilful_default_flag) AS wilful_default_flag
    FROM loans l LEFT JOIN pulls r ON r.customer_id = l.customer_id GROUP BY 1)
  ON COLUMNS(* EXCLUDE (disbursement_month, loans)) INTO NAME input VALUE present)
UNION ALL
SELECT disbursement_month, 'application_form' AS source_table, input, loans, loans - present AS missing, (loans - present) / loans AS missing_share FROM (
  UNPIVOT (
    SELECT CAST(date_trunc('month', l.disbursement_date) AS DATE) AS disbursement_month, count(*) AS loans,
           count(r.declared_income) AS declared_income, count(r.work_experience_years) AS work_experience_years,
           count(r.years_at_current_employer) AS years_at_current_employer, count(r.requested_amount) AS requested_amount,
           count(r.requested_tenure) AS requested_tenure, count(r.foir) AS foir,
           count(r.existing_monthly_obligations) AS existing_monthly_obligations, count(r.co_applicant_flag) AS co_applicant_flag,
           count(r.co_applicant_income) AS co_applicant_income, count(r.ltv_ratio) AS ltv_ratio, count(r.property_value) AS property_value
    FROM loans l LEFT JOIN applications r ON r.customer_id = l.customer_id GROUP BY 1)
  ON COLUMNS(* EXCLUDE (disbursement_month, loans)) INTO NAME input VALUE present)
UNION ALL
SELECT disbursement_month, 'bank_statement' AS source_table, input, loans, loans - present AS missing, (loans - present) / loans AS missing_share FROM (
  UNPIVOT (
    SELECT CAST(date_trunc('month', l.disbursement_date) AS DATE) AS disbursement_month, count(*) AS loans,
           count(r.avg_monthly_credit) AS avg_monthly_credit, count(r.avg_monthly_debit) AS avg_monthly_debit,
           count(r.avg_eod_balance) AS avg_eod_balance, count(r.min_balance) AS min_balance, count(r.max_balance) AS max_balance,
           count(r.emi_bounce_count) AS emi_bounce_count, count(r.salary_credit_count) AS salary_credit_count,
           count(r.salary_flag) AS salary_flag, count(r.inward_cheque_bounce_count) AS inward_cheque_bounce_count,
           count(r.outward_cheque_bounce_count) AS outward_cheque_bounce_count, count(r.avg_monthly_emi_outflow) AS avg_monthly_emi_outflow,
           count(r.cash_withdrawal_pct) AS cash_withdrawal_pct, count(r.upi_txn_count_monthly) AS upi_txn_count_monthly,
           count(r.international_txn_flag) AS international_txn_flag, count(r.gaming_txn_flag) AS gaming_txn_flag,
           count(r.casino_txn_flag) AS casino_txn_flag
    FROM loans l LEFT JOIN statements r ON r.customer_id = l.customer_id GROUP BY 1)
  ON COLUMNS(* EXCLUDE (disbursement_month, loans)) INTO NAME input VALUE present)
UNION ALL
SELECT disbursement_month, 'income_documents' AS source_table, input, loans, loans - present AS missing, (loans - present) / loans AS missing_share FROM (
  UNPIVOT (
    SELECT CAST(date_trunc('month', l.disbursement_date) AS DATE) AS disbursement_month, count(*) AS loans,
           count(r.verified_income) AS verified_income, count(r.income_deviation_pct) AS income_deviation_pct,
           count(r.itr_assessed_income) AS itr_assessed_income, count(r.mismatch_flag) AS mismatch_flag
    FROM loans l LEFT JOIN income_documents r ON r.customer_id = l.customer_id GROUP BY 1)
  ON COLUMNS(* EXCLUDE (disbursement_month, loans)) INTO NAME input VALUE present)
UNION ALL
SELECT disbursement_month, 'dpd_history' AS source_table, input, loans, loans - present AS missing, (loans - present) / loans AS missing_share FROM (
  UNPIVOT (
    SELECT CAST(date_trunc('month', l.disbursement_date) AS DATE) AS disbursement_month, count(*) AS loans,
           count(r.dpd) AS dpd, count(r.overdue_amount) AS overdue_amount, count(r.bounce_flag) AS bounce_flag,
           count(r.asset_class) AS asset_class, count(r.mob) AS mob
    FROM loans l LEFT JOIN history r ON r.loan_id = l.loan_id GROUP BY 1)
  ON COLUMNS(* EXCLUDE (disbursement_month, loans)) INTO NAME input VALUE present)
