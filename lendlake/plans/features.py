"""Feature jobs: bureau, repayment behaviour, cash flow, application and income verification.

Every feature table is one row per customer or per loan, built by one scan, one shuffle on the key
and column expressions; conditional aggregates replace the filter-then-regroup passes of a
row-at-a-time implementation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.columns import (
    EMPLOYMENT_RISK_PATTERNS,
    EMPLOYMENT_RISK_UNMATCHED,
    NPA_CLASSES,
    bool_flag,
    bool_int,
    bureau_score_band_num,
    bureau_score_band_text,
    employment_risk_rank,
    first_match,
    flag,
    norm_text,
    ratio_round,
    exact_ratio,
)
from lendlake.plans.current import (
    current_dpd,
    current_loans,
    latest_application,
    latest_cibil_pull,
    latest_statement,
)
from lendlake.sources.catalog import Feeds


def _ratio_or(num, den, fallback) -> F.Column:
    """num / den as double when den > 0, else the fallback (a null numerator stays null)."""
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(fallback).cast("double")


# ---------------------------------------------------------------- bureau

def bureau_feature_columns() -> list:
    """Feature expressions over one bureau pull row."""
    total = F.col("total_tradelines")
    return [
        F.col("bureau_score").cast("double").alias("bureau_score"),
        bureau_score_band_num(F.col("bureau_score")).alias("bureau_score_band_num"),
        F.col("credit_utilisation_pct").cast("double").alias("credit_utilisation_pct"),
        F.col("total_outstanding").cast("double").alias("total_outstanding"),
        F.col("recent_enquiries_6m").cast("double").alias("recent_enquiries_6m"),
        flag(F.col("max_dpd_12m") >= 90).alias("ever_dpd90_12m"),
        flag(F.col("max_dpd_24m") >= 90).alias("ever_dpd90_24m"),
        flag(F.col("written_off_accounts") > 0).alias("has_writeoff"),
        flag(F.col("recent_enquiries_3m") >= 3).alias("high_enquiry_flag"),
        flag(F.col("oldest_account_vintage_months") >= 60).alias("long_vintage_flag"),
        bool_flag("suit_filed_flag").alias("suit_filed_flag"),
        bool_flag("wilful_default_flag").alias("wilful_default_flag"),
        _ratio_or(F.col("unsecured_tradelines"), total, F.lit(0.0)).alias("unsecured_mix_ratio"),
        _ratio_or(F.col("recent_enquiries_6m"), total, F.col("recent_enquiries_6m")).alias("enquiry_per_tradeline"),
    ]


def bureau_features(bureau: DataFrame) -> DataFrame:
    """Per-customer features from the latest CIBIL pull."""
    return latest_cibil_pull(bureau).select("customer_id", *bureau_feature_columns())


def bureau_features_view(bureau: DataFrame) -> DataFrame:
    """The bureau feature view as the SQL layer defines it: one row per pull, every agency."""
    total = F.col("total_tradelines")
    return bureau.select(
        "customer_id",
        "bureau_agency",
        "bureau_pull_date",
        "bureau_score",
        bool_int("suit_filed_flag").alias("suit_filed_flag"),
        bool_int("wilful_default_flag").alias("wilful_default_flag"),
        flag(F.col("max_dpd_12m") >= 90).alias("ever_dpd90_12m"),
        flag(F.col("max_dpd_24m") >= 90).alias("ever_dpd90_24m"),
        flag(F.col("written_off_accounts") > 0).alias("has_writeoff"),
        flag(F.col("recent_enquiries_3m") >= 3).alias("high_enquiry_flag"),
        F.when(total > 0, ratio_round(F.col("unsecured_tradelines"), total, 4)).otherwise(F.lit(0.0)).alias(
            "unsecured_mix_ratio"
        ),
        bureau_score_band_text(F.col("bureau_score")).alias("bureau_score_band"),
    )


# ---------------------------------------------------------------- behaviour

def behavioral_features(dpd_history: DataFrame) -> DataFrame:
    """Per-loan repayment behaviour over the current (loan, month) rows, in one aggregation."""
    d = current_dpd(dpd_history)
    mob, dpd = F.col("mob"), F.col("dpd")
    agg = d.groupBy("loan_id").agg(
        F.max(dpd).alias("max_dpd_ever"),
        F.max("overdue_amount").alias("max_overdue_amount"),
        F.coalesce(F.sum("overdue_amount"), F.lit(0).cast("decimal(28,2)")).alias("total_overdue_amount"),
        F.count(F.when(F.col("bounce_flag"), 1)).alias("total_bounces"),
        F.count(mob).alias("total_mob"),
        F.max(mob).alias("max_mob"),
        F.coalesce(F.max(F.when(mob <= 12, dpd)), F.lit(0)).alias("max_dpd_12m_mob"),
        F.coalesce(F.max(F.when(mob <= 6, dpd)), F.lit(0)).alias("max_dpd_6m_mob"),
        F.max(F.when(dpd > 0, mob)).alias("__last_delinq"),
        F.max(flag(norm_text("asset_class").isin(NPA_CLASSES))).alias("ever_npa_flag"),
    )
    bounce_rate = F.when(F.col("total_mob") > 0, F.col("total_bounces") / F.col("total_mob")).otherwise(F.lit(0.0))
    return agg.select(
        "loan_id",
        "max_dpd_ever",
        F.col("max_overdue_amount").cast("decimal(18,2)").alias("max_overdue_amount"),
        F.col("total_overdue_amount").cast("decimal(28,2)").alias("total_overdue_amount"),
        "total_bounces",
        "total_mob",
        "max_mob",
        bounce_rate.alias("bounce_rate"),
        F.col("max_dpd_12m_mob").cast("int").alias("max_dpd_12m_mob"),
        F.col("max_dpd_6m_mob").cast("int").alias("max_dpd_6m_mob"),
        F.coalesce(F.col("__last_delinq"), F.lit(999)).cast("int").alias("last_delinq_mob"),
        F.when(F.col("__last_delinq").isNull(), F.lit(999))
        .otherwise(F.col("max_mob") - F.col("__last_delinq"))
        .cast("int")
        .alias("months_since_last_delinquency"),
        F.col("ever_npa_flag").cast("int").alias("ever_npa_flag"),
        flag(bounce_rate >= 0.25).alias("chronic_delinquent"),
        flag(F.col("max_dpd_6m_mob") >= 30).alias("recent_stress_flag"),
    )


def behavioral_features_view(dpd_history: DataFrame, loan_master: DataFrame) -> DataFrame:
    """The behavioural view as the SQL layer defines it: every delivered row counts.

    The history is aggregated per loan first (a map-side combine, so a loan with many rows is
    reduced before the shuffle) and only then joined to the one-row-per-loan current loans.
    """
    mob, dpd = F.col("mob"), F.col("dpd")
    agg = dpd_history.groupBy("loan_id").agg(
        F.max(dpd).alias("max_dpd_ever"),
        F.max(F.when(mob <= 12, dpd).when(mob.isNull() | (mob > 12), F.lit(0))).alias("max_dpd_12m_mob"),
        F.max(F.when(mob <= 6, dpd).when(mob.isNull() | (mob > 6), F.lit(0))).alias("max_dpd_6m_mob"),
        F.max("overdue_amount").alias("max_overdue_amount"),
        F.sum("overdue_amount").alias("total_overdue_amount"),
        F.sum(F.col("bounce_flag").cast("int")).cast("long").alias("total_bounces"),
        F.count(F.lit(1)).alias("total_months_on_book"),
        F.max(mob).alias("__max_mob"),
        F.max(F.when(dpd > 0, mob)).alias("__last_delinq"),
        F.max(F.when(F.col("asset_class").isin(NPA_CLASSES), 1).otherwise(0)).alias("ever_npa_flag"),
    )
    loans = current_loans(loan_master).select("loan_id", "customer_id")
    return agg.join(loans, "loan_id").select(
        "loan_id",
        "customer_id",
        "max_dpd_ever",
        F.col("max_dpd_12m_mob").cast("int").alias("max_dpd_12m_mob"),
        F.col("max_dpd_6m_mob").cast("int").alias("max_dpd_6m_mob"),
        F.col("max_overdue_amount").cast("decimal(18,2)").alias("max_overdue_amount"),
        F.col("total_overdue_amount").cast("decimal(28,2)").alias("total_overdue_amount"),
        "total_bounces",
        "total_months_on_book",
        ratio_round(F.col("total_bounces"), F.col("total_months_on_book"), 4).alias("bounce_rate"),
        (F.col("__max_mob") - F.col("__last_delinq")).cast("int").alias("months_since_last_delinquency"),
        F.col("ever_npa_flag").cast("int").alias("ever_npa_flag"),
    )


# ---------------------------------------------------------------- cash flow

def cashflow_feature_columns() -> list:
    """Feature expressions over one bank statement row."""
    credit = F.col("avg_monthly_credit")

    def ratio(num):
        return F.when(credit > 0, ratio_round(num, credit, 4)).otherwise(F.lit(0.0))

    bounces = F.col("emi_bounce_count") + F.col("inward_cheque_bounce_count") + F.col("outward_cheque_bounce_count")
    return [
        ratio(credit - F.col("avg_monthly_debit")).alias("net_cashflow_ratio"),
        ratio(F.col("avg_monthly_emi_outflow")).alias("emi_to_income_ratio"),
        ratio(F.col("avg_eod_balance")).alias("balance_to_income_ratio"),
        flag(bounces >= 3).alias("high_stress_flag"),
        flag(F.col("cash_withdrawal_pct") > 40).alias("high_cash_flag"),
        bool_flag("salary_flag").alias("salary_flag"),
        bool_flag("gaming_txn_flag").alias("gaming_txn_flag"),
        bool_flag("casino_txn_flag").alias("casino_txn_flag"),
    ]


def cashflow_features(bank: DataFrame) -> DataFrame:
    """Per-customer cash-flow ratios and stress flags from the latest statement."""
    return latest_statement(bank).select("customer_id", *cashflow_feature_columns())


# ---------------------------------------------------------------- application

def application_feature_columns(a: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Application features of application rows already joined to their income verification."""
    declared = F.col("declared_income")
    co_flag = bool_flag("co_applicant_flag")
    effective = F.when(co_flag == 1, declared + F.coalesce(F.col("co_applicant_income"), F.lit(0))).otherwise(declared)
    a = a.withColumn("__effective", effective.cast("double"))
    return a.select(
        "customer_id",
        "application_id",
        *keep,
        employment_risk_rank(F.col("employment_type")).alias("employment_risk_rank"),
        bool_flag("mismatch_flag").alias("mismatch_flag"),
        co_flag.alias("co_applicant_flag"),
        flag(F.col("foir") > 0.60).alias("high_foir_flag"),
        flag(F.col("ltv_ratio") > 0.85).alias("high_ltv_flag"),
        flag(F.col("work_experience_years") < 2).alias("low_experience"),
        _ratio_or(declared, F.col("verified_income"), F.lit(1.0)).alias("declared_to_verified_ratio"),
        _ratio_or(F.coalesce(F.col("itr_assessed_income"), F.lit(0)), declared, F.lit(0.0)).alias(
            "itr_to_declared_ratio"
        ),
        F.col("__effective").alias("effective_income"),
        _ratio_or(F.coalesce(F.col("requested_amount"), F.lit(0)), F.col("__effective"), F.lit(0.0)).alias(
            "loan_to_income_ratio"
        ),
    )


def income_verification(income: DataFrame) -> DataFrame:
    """The income-verification columns the application features use, one row per customer."""
    return income.select("customer_id", "mismatch_flag", "verified_income", "itr_assessed_income")


def application_features(application: DataFrame, income: DataFrame) -> DataFrame:
    """Per-customer underwriting features from the latest application and income verification."""
    app = latest_application(application)
    return application_feature_columns(app.join(income_verification(income), "customer_id", "left"))


def employment_risk_rules(
    application: DataFrame, patterns: Sequence[tuple[str, int]] = tuple(EMPLOYMENT_RISK_PATTERNS), unmatched: int = EMPLOYMENT_RISK_UNMATCHED
) -> DataFrame:
    """Employment risk of every application by an ordered table of (pattern, rank) that analysts can change."""
    match = first_match(F.col("employment_type"), patterns)
    return application.select("application_id", "employment_type", match.alias("_match")).select(
        "application_id", "employment_type", F.col("_match.pattern").alias("matched_pattern"),
        F.coalesce("_match.rank", F.lit(unmatched)).cast("int").alias("employment_risk_rank"))


def income_deviation(income: DataFrame) -> DataFrame:
    """Declared-versus-verified income deviation in percent, recomputed from the two amounts."""
    declared, verified = F.col("declared_income"), F.col("verified_income")
    dev = F.round(exact_ratio(declared - verified, F.greatest(verified, F.lit(1))) * F.lit(100).cast("decimal(3,0)"), 2)
    return income.select(
        "customer_id",
        "declared_income",
        "verified_income",
        F.when(declared.isNull() | verified.isNull(), F.lit(None)).otherwise(dev).cast("double").alias(
            "income_deviation_pct"
        ),
        bool_flag("mismatch_flag").alias("income_mismatch_flag"),
    )


# ---------------------------------------------------------------- jobs

def bureau_features_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per-customer bureau features from the latest CIBIL pull."""
    return bureau_features(Feeds(spark, feeds_dir).bureau_cibil)


def bureau_features_view_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Bureau feature view: one row per pull of any agency."""
    return bureau_features_view(Feeds(spark, feeds_dir).bureau_cibil)


def behavioral_features_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per-loan repayment behaviour over the current delinquency history."""
    return behavioral_features(Feeds(spark, feeds_dir).dpd_history)


def behavioral_features_view_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Behavioural view over every delivered history row, joined to the loan's customer."""
    f = Feeds(spark, feeds_dir)
    return behavioral_features_view(f.dpd_history, f.loan_master)


def cashflow_features_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per-customer cash-flow features from the latest bank statement."""
    return cashflow_features(Feeds(spark, feeds_dir).bank_statement)


def application_features_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per-customer application features with income verification."""
    f = Feeds(spark, feeds_dir)
    return application_features(f.application_form, f.income_documents)


def employment_risk_rules_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Employment risk rank and matching pattern per application."""
    return employment_risk_rules(Feeds(spark, feeds_dir).application_form)


def income_deviation_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Recomputed income deviation per verified customer."""
    return income_deviation(Feeds(spark, feeds_dir).income_documents)
