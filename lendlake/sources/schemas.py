"""Fixed schemas, declared keys and required columns of the thirteen raw lending feeds."""

from __future__ import annotations

from pyspark.sql.types import StructType

# Declared schema of every feed, in delivery column order (money is decimal(18,2) unless noted).
FEED_DDL: dict[str, str] = {
    "customer_master": (
        "customer_id BIGINT, cif_number STRING, customer_name STRING, dob DATE, age INT, gender STRING, "
        "marital_status STRING, occupation_type STRING, annual_income DECIMAL(18,2), city STRING, "
        "state STRING, pincode STRING, pan_number STRING, mobile_number STRING, email_id STRING, "
        "kyc_status STRING, years_at_current_residence INT, own_rent_flag STRING, load_date DATE"
    ),
    "loan_master": (
        "loan_id BIGINT, customer_id BIGINT, product_code STRING, product_description STRING, "
        "sanction_amount DECIMAL(18,2), interest_rate DECIMAL(6,2), tenure_months INT, "
        "emi_amount DECIMAL(18,2), loan_status STRING, disbursement_date DATE, maturity_date DATE, "
        "branch_code STRING, sourcing_channel STRING, loan_officer_id STRING, "
        "processing_fee DECIMAL(12,2), insurance_flag BOOLEAN, load_date DATE"
    ),
    "application_form": (
        "application_id BIGINT, customer_id BIGINT, declared_income DECIMAL(18,2), employment_type STRING, "
        "company_name STRING, company_category STRING, work_experience_years INT, "
        "years_at_current_employer INT, loan_purpose STRING, requested_amount DECIMAL(18,2), "
        "requested_tenure INT, foir DECIMAL(6,4), existing_monthly_obligations DECIMAL(18,2), "
        "co_applicant_flag BOOLEAN, co_applicant_income DECIMAL(18,2), ltv_ratio DECIMAL(6,4), "
        "property_value DECIMAL(18,2), application_date DATE, application_status STRING, "
        "credit_decisioning_model STRING, load_date DATE"
    ),
    "bureau_cibil": (
        "customer_id BIGINT, bureau_agency STRING, bureau_score INT, score_version STRING, "
        "total_tradelines INT, secured_tradelines INT, unsecured_tradelines INT, "
        "credit_card_tradelines INT, total_outstanding DECIMAL(18,2), total_sanctioned_limit DECIMAL(18,2), "
        "credit_utilisation_pct DECIMAL(6,2), recent_enquiries_3m INT, recent_enquiries_6m INT, "
        "max_dpd_12m INT, max_dpd_24m INT, number_of_defaults INT, oldest_account_vintage_months INT, "
        "written_off_accounts INT, suit_filed_flag BOOLEAN, wilful_default_flag BOOLEAN, "
        "bureau_pull_date DATE, load_date DATE"
    ),
    "bureau_refresh": (
        "customer_id BIGINT, bureau_agency STRING, refresh_cycle STRING, bureau_score INT, "
        "score_delta_vs_previous DECIMAL(8,2), total_tradelines INT, secured_tradelines INT, "
        "unsecured_tradelines INT, total_outstanding DECIMAL(18,2), recent_enquiries_3m INT, "
        "max_dpd_12m INT, number_of_defaults INT, credit_utilisation_pct DECIMAL(6,2), "
        "new_accounts_opened_3m INT, bureau_pull_date DATE, load_date DATE"
    ),
    "dpd_history": (
        "loan_id BIGINT, month_end_date DATE, dpd INT, overdue_amount DECIMAL(18,2), emi_due DECIMAL(18,2), "
        "bounce_flag BOOLEAN, asset_class STRING, mob INT, load_date DATE"
    ),
    "account_portfolio_monthly": (
        "loan_id BIGINT, month_end_date DATE, outstanding_principal DECIMAL(18,2), "
        "accrued_interest DECIMAL(18,2), dpd INT, asset_class STRING, provision_amount DECIMAL(18,2), "
        "write_off_flag BOOLEAN, npa_classification_date DATE, load_date DATE"
    ),
    "repayment_transactions": (
        "txn_id BIGINT, loan_id BIGINT, txn_date DATE, txn_amount DECIMAL(18,2), txn_type STRING, "
        "payment_mode STRING, instrument_no STRING, bounce_flag BOOLEAN, bounce_reason STRING, "
        "penal_interest_levied DECIMAL(12,2), utr_number STRING, load_date DATE"
    ),
    "bank_statement": (
        "customer_id BIGINT, avg_monthly_credit DECIMAL(18,2), avg_monthly_debit DECIMAL(18,2), "
        "avg_eod_balance DECIMAL(18,2), min_balance DECIMAL(18,2), max_balance DECIMAL(18,2), "
        "emi_bounce_count INT, salary_credit_count INT, salary_flag BOOLEAN, "
        "inward_cheque_bounce_count INT, outward_cheque_bounce_count INT, "
        "avg_monthly_emi_outflow DECIMAL(18,2), cash_withdrawal_pct DECIMAL(6,2), "
        "upi_txn_count_monthly INT, international_txn_flag BOOLEAN, gaming_txn_flag BOOLEAN, "
        "casino_txn_flag BOOLEAN, credit_card_payment_flag BOOLEAN, statement_start_date DATE, "
        "statement_end_date DATE, bank_name STRING, account_type STRING, load_date DATE"
    ),
    "income_documents": (
        "customer_id BIGINT, declared_income DECIMAL(18,2), verified_income DECIMAL(18,2), "
        "income_deviation_pct DECIMAL(6,2), document_type STRING, document_source STRING, "
        "mismatch_flag BOOLEAN, mismatch_severity STRING, itr_assessed_income DECIMAL(18,2), "
        "gst_turnover DECIMAL(18,2), form26as_tds_amount DECIMAL(18,2), verification_status STRING, "
        "verification_date DATE, verifier_agency STRING, load_date DATE"
    ),
    "settlement_cases": (
        "loan_id BIGINT, settlement_date DATE, outstanding_at_settlement DECIMAL(18,2), "
        "settlement_amount DECIMAL(18,2), waiver_amount DECIMAL(18,2), waiver_percentage DECIMAL(6,2), "
        "settlement_type STRING, sanctioned_by STRING, first_payment_date DATE, noc_issued_flag BOOLEAN, "
        "load_date DATE"
    ),
    "write_off_data": (
        "loan_id BIGINT, writeoff_date DATE, writeoff_amount DECIMAL(18,2), writeoff_type STRING, "
        "npa_date DATE, dpd_at_writeoff INT, recovery_amount DECIMAL(18,2), recovery_date DATE, "
        "recovery_channel STRING, arc_pool_name STRING, load_date DATE"
    ),
    "disbursement_details": (
        "loan_id BIGINT, disbursement_tranche_no INT, disbursement_date DATE, disbursed_amount DECIMAL(18,2), "
        "payment_mode STRING, beneficiary_account STRING, beneficiary_ifsc STRING, "
        "disbursement_reference_no STRING, load_date DATE"
    ),
}

FEEDS: tuple[str, ...] = tuple(FEED_DDL)

# Declared primary key of every feed that has one, in declared order.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "customer_master": ("customer_id",),
    "loan_master": ("loan_id",),
    "application_form": ("application_id",),
    "bureau_cibil": ("customer_id", "bureau_agency"),
    "bureau_refresh": ("customer_id", "bureau_agency", "refresh_cycle"),
    "dpd_history": ("loan_id", "month_end_date"),
    "account_portfolio_monthly": ("loan_id", "month_end_date"),
    "repayment_transactions": ("txn_id",),
    "bank_statement": ("customer_id",),
    "income_documents": ("customer_id",),
    "settlement_cases": ("loan_id",),
    "write_off_data": ("loan_id",),
}

# Columns a feed must carry for the feature jobs to run.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "customer_master": ("customer_id", "age", "gender", "annual_income"),
    "loan_master": ("loan_id", "customer_id", "sanction_amount", "loan_status"),
    "bureau_cibil": ("customer_id", "bureau_score", "max_dpd_12m"),
    "application_form": ("customer_id", "declared_income", "foir", "ltv_ratio"),
    "bank_statement": ("customer_id", "avg_monthly_credit", "emi_bounce_count"),
    "dpd_history": ("loan_id", "dpd", "mob"),
}

# Referential links: (child feed, child column, parent feed); parents are keyed by the same column.
REFERENCES: tuple[tuple[str, str, str], ...] = (
    ("loan_master", "customer_id", "customer_master"),
    ("application_form", "customer_id", "customer_master"),
    ("bureau_cibil", "customer_id", "customer_master"),
    ("bureau_refresh", "customer_id", "customer_master"),
    ("bank_statement", "customer_id", "customer_master"),
    ("income_documents", "customer_id", "customer_master"),
    ("dpd_history", "loan_id", "loan_master"),
    ("account_portfolio_monthly", "loan_id", "loan_master"),
    ("repayment_transactions", "loan_id", "loan_master"),
    ("settlement_cases", "loan_id", "loan_master"),
    ("write_off_data", "loan_id", "loan_master"),
)


def schema_of(feed: str) -> StructType:
    """The declared StructType of a feed."""
    return StructType.fromDDL(FEED_DDL[feed])
