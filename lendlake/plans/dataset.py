"""The wide tables: master feature join, labelled modelling table, loan 360 view.

The loan spine is one row per current loan; every feature block is one row per loan or per
customer, so each join is one-to-one or many-to-one on a unique key and never fans out.  Hot
customers (the pooled co-lending obligor) are handled by AQE's skew-join split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.columns import bureau_score_band_text, exact_ratio, norm_text
from lendlake.operators import prep
from lendlake.plans.collections import latest_tranche_per_loan
from lendlake.plans.current import (
    current_customers,
    current_loans,
    latest_application,
    latest_cibil_pull,
    latest_dpd,
    latest_portfolio,
    latest_refresh,
    latest_statement,
    latest_txn,
)
from lendlake.plans.features import (
    application_feature_columns,
    behavioral_features,
    bureau_feature_columns,
    bureau_features,
    cashflow_feature_columns,
)
from lendlake.plans.targets import OBSERVATION_MONTHS, target_calendar_window, target_mob_window
from lendlake.session import checkpointed
from lendlake.sources.catalog import Feeds

# Skewed modelling columns clipped to their 1st and 99th percentiles.
WINSORISED_COLUMNS = [
    "bureau_score",
    "credit_utilisation_pct",
    "total_outstanding",
    "avg_monthly_credit",
    "avg_eod_balance",
    "declared_income",
    "sanction_amount",
    "max_overdue_amount",
]

# Columns never used as model inputs: identifiers, dates, the label and flags derived from it.
NON_FEATURES = {
    "target_default",
    "loan_id",
    "customer_id",
    "application_id",
    "observation_date",
    "load_date",
    "disbursement_date",
    "application_date",
    "dpd30_flag",
    "dpd60_flag",
    "dpd90_flag",
    "settlement_flag",
    "writeoff_flag",
    "max_dpd_in_window",
}

_BUREAU_RAW = [
    "total_tradelines", "secured_tradelines", "unsecured_tradelines", "credit_card_tradelines",
    "total_sanctioned_limit", "recent_enquiries_3m", "max_dpd_12m", "max_dpd_24m", "number_of_defaults",
    "oldest_account_vintage_months", "written_off_accounts",
]
_STATEMENT_RAW = [
    "avg_monthly_credit", "avg_monthly_debit", "avg_eod_balance", "min_balance", "max_balance", "emi_bounce_count",
    "salary_credit_count", "inward_cheque_bounce_count", "outward_cheque_bounce_count", "avg_monthly_emi_outflow",
    "cash_withdrawal_pct", "upi_txn_count_monthly",
]
_APPLICATION_RAW = [
    "declared_income", "work_experience_years", "years_at_current_employer", "requested_amount", "requested_tenure",
    "foir", "existing_monthly_obligations", "co_applicant_income", "ltv_ratio", "property_value",
]


_APPLICATION_TEXT = ("employment_type", "company_category", "loan_purpose")


def _doubles(df: DataFrame, cols: list[str]) -> list:
    return [F.col(c).cast("double").alias(c) for c in cols]


def bureau_block(bureau: DataFrame) -> DataFrame:
    """Per-customer bureau features plus the pull's raw tradeline and delinquency counts (one pick)."""
    band = bureau_score_band_text(F.col("bureau_score")).alias("bureau_score_band_text")
    return latest_cibil_pull(bureau).select("customer_id", *bureau_feature_columns(), *_doubles(bureau, _BUREAU_RAW), band)


def statement_block(bank: DataFrame) -> DataFrame:
    """Per-customer cash-flow features plus the statement's raw averages and counts (one pick)."""
    return latest_statement(bank).select(
        "customer_id",
        *cashflow_feature_columns(),
        *_doubles(bank, _STATEMENT_RAW),
        F.coalesce(F.col("international_txn_flag").cast("int"), F.lit(0)).alias("international_txn_flag"),
    )


def application_block(application: DataFrame, income: DataFrame) -> DataFrame:
    """Per-customer application features, raw application terms and income verification (one pick)."""
    inc_declared, verified = F.col("__inc_declared"), F.col("verified_income")
    deviation = F.when(inc_declared.isNull() | verified.isNull(), F.lit(None)).otherwise(
        F.round(exact_ratio(inc_declared - verified, F.greatest(verified, F.lit(1))) * F.lit(100).cast("decimal(3,0)"), 2)
    ).cast("double")
    inc = (
        income.select(
            "customer_id", "mismatch_flag", "verified_income", "itr_assessed_income",
            F.col("declared_income").alias("__inc_declared"),
        )
        .withColumn("income_deviation_pct", deviation)
        .drop("__inc_declared")
    )
    joined = latest_application(application).join(inc, "customer_id", "left")
    raw = (*_APPLICATION_RAW, "income_deviation_pct", "verified_income", "itr_assessed_income")
    feats = application_feature_columns(joined, keep=(*raw, *_APPLICATION_TEXT))
    own = [c for c in feats.columns if c not in (*raw, *_APPLICATION_TEXT)]
    return feats.select(*own, *_doubles(feats, raw), *[norm_text(c).alias(c) for c in _APPLICATION_TEXT])


def loan_block(loan_master: DataFrame) -> DataFrame:
    """Terms of every current loan."""
    return current_loans(loan_master).select(
        "loan_id",
        "customer_id",
        "product_code",
        norm_text("sourcing_channel").alias("sourcing_channel"),
        "disbursement_date",
        *_doubles(loan_master, ["sanction_amount", "interest_rate", "tenure_months"]),
    )


def behaviour_block(dpd_history: DataFrame, last_month_on_book: int | None = None) -> DataFrame:
    """Repayment behaviour of every loan, only up to ``last_month_on_book`` of its life if that is given."""
    history = dpd_history if last_month_on_book is None else dpd_history.where(F.col("mob") <= last_month_on_book)
    behaviour = behavioral_features(history)
    return behaviour.select("loan_id", *_doubles(behaviour, [c for c in behaviour.columns if c != "loan_id"]))


def master_join(loans: DataFrame, behaviour: DataFrame, bureau: DataFrame, statement: DataFrame, application: DataFrame) -> DataFrame:
    """The feature blocks of every loan and its customer side by side."""
    wide = loans.join(behaviour, "loan_id", "left")
    for block in (bureau, statement, application):
        wide = wide.join(block, "customer_id", "left")
    return wide


def model_features(f: Feeds, last_month_on_book: int | None = None) -> DataFrame:
    """One wide row per current loan: loan terms and its behavioural, bureau, cash-flow and application blocks.

    With ``last_month_on_book``, behaviour counts only up to that month of a loan's life."""
    return master_join(
        loan_block(f.loan_master), behaviour_block(f.dpd_history, last_month_on_book), bureau_block(f.bureau_cibil),
        statement_block(f.bank_statement), application_block(f.application_form, f.income_documents))


def labelled_master(f: Feeds) -> DataFrame:
    """The master feature join restricted to loans with a months-on-book label (before imputation).

    The label is read from the months after ``OBSERVATION_MONTHS``, so the features end there."""
    labels = target_mob_window(f.dpd_history, f.settlement_cases, f.write_off_data)
    return model_features(f, OBSERVATION_MONTHS).join(labels, "loan_id")


def modelling_dataset(f: Feeds) -> DataFrame:
    """The modelling view: master features inner-joined to the calendar-window labels.

    The label counts months that end after the observation date, ``OBSERVATION_MONTHS`` after
    disbursement; the last month that surely ended before is the one before that."""
    labels = target_calendar_window(f.loan_master, f.dpd_history, f.settlement_cases, f.write_off_data).drop(
        "customer_id"
    )
    return model_features(f, OBSERVATION_MONTHS - 1).join(labels, "loan_id")


def build_model_dataset(f: Feeds) -> DataFrame:
    """One row per labelled loan: features, label, median/mode imputation, 1 %/99 % winsorising.

    The joined master is checkpointed once; the median, mode and percentile passes read it.
    """
    master = checkpointed(labelled_master(f))
    imputed = prep.impute(master, exclude=list(NON_FEATURES))
    return prep.winsorise(imputed, WINSORISED_COLUMNS)


def feature_columns(table: DataFrame) -> list[str]:
    """Numeric model inputs of a modelling table, in table order."""
    return prep.numeric_columns(table, exclude=list(NON_FEATURES))


def loan360_master(f: Feeds) -> DataFrame:
    """Every current loan with its customer and the latest record of every other feed."""

    def prefixed(df: DataFrame, key: str, prefix: str) -> DataFrame:
        return df.select(key, *[F.col(c).alias(f"{prefix}{c}") for c in df.columns if c != key])

    loans = current_loans(f.loan_master)
    customers = prefixed(current_customers(f.customer_master).drop("load_date"), "customer_id", "cust_")
    app = prefixed(latest_application(f.application_form).drop("load_date"), "customer_id", "app_")
    cibil = prefixed(latest_cibil_pull(f.bureau_cibil).drop("load_date"), "customer_id", "cibil_")
    refresh = prefixed(latest_refresh(f.bureau_refresh).drop("load_date"), "customer_id", "refresh_")
    statement = prefixed(latest_statement(f.bank_statement).drop("load_date"), "customer_id", "stmt_")
    income = prefixed(f.income_documents.drop("load_date"), "customer_id", "income_")
    dpd = prefixed(latest_dpd(f.dpd_history).drop("load_date"), "loan_id", "dpd_")
    portfolio = prefixed(latest_portfolio(f.account_portfolio_monthly).drop("load_date"), "loan_id", "port_")
    txn = prefixed(latest_txn(f.repayment_transactions).drop("load_date"), "loan_id", "txn_")
    settlement = prefixed(f.settlement_cases.drop("load_date"), "loan_id", "settle_")
    write_off = prefixed(f.write_off_data.drop("load_date"), "loan_id", "wo_")
    tranche = prefixed(latest_tranche_per_loan(f.disbursement_details).drop("load_date"), "loan_id", "disb_")
    out = loans
    for block in (dpd, portfolio, txn, settlement, write_off, tranche):
        out = out.join(block, "loan_id", "left")
    for block in (customers, app, cibil, refresh, statement, income):
        out = out.join(block, "customer_id", "left")
    return out


def approx_feature_quantiles(f: Feeds, accuracy: int = 10000) -> DataFrame:
    """Approximate 1st / 99th percentiles of the winsorised columns from their source tables.

    ``percentile_approx`` keeps a mergeable quantile sketch per column, so the bounds cost one
    pass with map-side combine and a fixed memory per column whatever the row count.
    """
    bureau = bureau_features(f.bureau_cibil)
    stmt = latest_statement(f.bank_statement)
    app = latest_application(f.application_form)
    loans = current_loans(f.loan_master)
    behaviour = behavioral_features(f.dpd_history)
    sources = [
        (bureau, ["bureau_score", "credit_utilisation_pct", "total_outstanding"]),
        (stmt, ["avg_monthly_credit", "avg_eod_balance"]),
        (app, ["declared_income"]),
        (loans, ["sanction_amount"]),
        (behaviour, ["max_overdue_amount"]),
    ]
    long = None
    for df, cols in sources:
        part = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], cols, "column_name", "value")
        long = part if long is None else long.unionByName(part)
    g = long.where(F.col("value").isNotNull()).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.01, 0.99], accuracy).alias("__q"),
    )
    return g.select("column_name", "n", F.col("__q")[0].alias("q01"), F.col("__q")[1].alias("q99"))


def impute_winsorise_bureau(bureau: DataFrame) -> DataFrame:
    """Bureau features with every null set to its column median, then three columns clipped to 1 %/99 %."""
    b = bureau_features(bureau)
    doubles = b.select("customer_id", *[F.col(c).cast("double").alias(c) for c in b.columns if c != "customer_id"])
    doubles = checkpointed(doubles)
    imputed = prep.impute(doubles, numeric=[c for c in doubles.columns if c != "customer_id"], text=[])
    return prep.winsorise(imputed, ["credit_utilisation_pct", "total_outstanding", "recent_enquiries_6m"])


def target_correlations(table: DataFrame, label: str = "target_default", top: int = 20) -> DataFrame:
    """Top numeric features by absolute Pearson correlation with the label, in one aggregate."""
    feats = feature_columns(table)
    y = F.col(label).cast("double")

    def pearson(c: str):
        x = F.col(c).cast("double")
        return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))

    corr = table.agg(*[pearson(c).alias(c) for c in feats])
    long = corr.unpivot([], feats, "feature", "correlation").where(F.col("correlation").isNotNull())
    return (
        long.select("feature", "correlation", F.abs("correlation").alias("abs_correlation"))
        .orderBy(F.col("abs_correlation").desc(), "feature")
        .limit(top)
    )


# ---------------------------------------------------------------- jobs

def model_features_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return model_features(Feeds(spark, feeds_dir))


def modelling_dataset_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return modelling_dataset(Feeds(spark, feeds_dir))


def build_model_dataset_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return build_model_dataset(Feeds(spark, feeds_dir))


def impute_master_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The labelled master with numeric medians and text modes filled in."""
    return prep.impute(checkpointed(labelled_master(Feeds(spark, feeds_dir))), exclude=list(NON_FEATURES))


def winsorise_master_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The imputed master with the eight skewed columns clipped."""
    return build_model_dataset(Feeds(spark, feeds_dir))


def loan360_master_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return loan360_master(Feeds(spark, feeds_dir))


def approx_feature_quantiles_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return approx_feature_quantiles(Feeds(spark, feeds_dir))


def impute_winsorise_bureau_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return impute_winsorise_bureau(Feeds(spark, feeds_dir).bureau_cibil)


def target_correlations_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return target_correlations(build_model_dataset(Feeds(spark, feeds_dir)))
