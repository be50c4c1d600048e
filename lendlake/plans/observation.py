"""Features as they were known on each loan's observation date, and a backtest that relies on them.

The label of a loan is read from the months after its observation date.  Whatever was dated or
delivered later than that day must not describe the loan, or a model trained on it would see the
outcome that it is meant to predict.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators import prep
from lendlake.operators.asof import latest_known
from lendlake.plans.current import current_loans
from lendlake.plans.modeling import AUC_GATE, LABEL, auc_of, fit_gbt, probability
from lendlake.plans.targets import target_calendar_window
from lendlake.session import checkpointed
from lendlake.sources.catalog import Feeds

#: Numeric inputs of the backtested model.
INPUTS = ["sanction_amount", "interest_rate", "tenure_months", "months_reported", "max_dpd", "last_dpd", "bounces", "bureau_score", "foir"]
#: The label of a loan is complete this many months after its observation date.
OUTCOME_MONTHS = 12


def known_history(loans: DataFrame, dpd_history: DataFrame) -> DataFrame:
    """Months reported, worst and last days past due of each loan, as delivered up to ``observation_date``.

    A month that was restated later keeps the version that was known then."""
    rows = dpd_history.select("loan_id", "month_end_date", "load_date", "dpd").join(loans.select("loan_id", "observation_date"), "loan_id")
    known = rows.where((F.col("month_end_date") <= F.col("observation_date")) & (F.col("load_date") <= F.col("observation_date")))
    months = known.groupBy("loan_id", "month_end_date").agg(F.max_by("dpd", "load_date").alias("dpd"))
    return months.groupBy("loan_id").agg(
        F.count("*").alias("months_reported"), F.max("dpd").alias("max_dpd"), F.max_by("dpd", "month_end_date").alias("last_dpd"))


def known_bounces(loans: DataFrame, transactions: DataFrame) -> DataFrame:
    """Bounced transactions of each loan that were booked and delivered up to ``observation_date``.

    Transactions are counted per loan and day before they meet the loans, so an account that
    collects for many borrowers brings at most one row per day to the join."""
    dated = transactions.where("bounce_flag and txn_date is not null and load_date is not null")
    once = dated.groupBy("txn_id", "loan_id").agg(F.min(F.greatest("txn_date", "load_date")).alias("known_on"))
    daily = once.groupBy("loan_id", "known_on").agg(F.count("*").alias("n"))
    known = daily.join(loans.select("loan_id", "observation_date"), "loan_id").where("known_on <= observation_date")
    return known.groupBy("loan_id").agg(F.sum("n").alias("bounces"))


def observation_date_features(f: Feeds) -> DataFrame:
    """One row per labelled loan: its terms, and history, bounces, bureau pull and application as known at observation.

    Later records change only ``target_default``.  Counts are 0 and other values null where
    nothing was known."""
    labels = target_calendar_window(f.loan_master, f.dpd_history, f.settlement_cases, f.write_off_data)
    terms = current_loans(f.loan_master).select("loan_id", "sanction_amount", "interest_rate", "tenure_months")
    loans = checkpointed(labels.select("loan_id", "customer_id", "observation_date", "target_default").join(terms, "loan_id"))
    pulls = f.bureau_cibil.where(F.upper(F.trim("bureau_agency")) == "CIBIL").select("customer_id", "bureau_pull_date", "bureau_score", "load_date")
    pull = latest_known(loans, pulls, "customer_id", "observation_date", "bureau_pull_date",
                        [F.col("load_date").desc(), F.col("bureau_score").desc_nulls_last()]).drop("load_date")
    applications = f.application_form.select("customer_id", "application_date", "application_id", "foir")
    application = latest_known(loans, applications, "customer_id", "observation_date", "application_date", [F.col("application_id").desc()])
    wide = loans.join(known_history(loans, f.dpd_history), "loan_id", "left").join(known_bounces(loans, f.repayment_transactions), "loan_id", "left")
    wide = wide.join(pull, ["customer_id", "observation_date"], "left").join(application, ["customer_id", "observation_date"], "left")
    return wide.select(
        "loan_id", "observation_date", "target_default", "sanction_amount", "interest_rate", "tenure_months",
        F.coalesce("months_reported", F.lit(0)).alias("months_reported"), "max_dpd", "last_dpd",
        F.coalesce("bounces", F.lit(0)).alias("bounces"), "bureau_pull_date", "bureau_score", "application_id", "foir")


# ---------------------------------------------------------------- backtest

def observed_in(year: int):
    return F.year("observation_date") == year


def complete_before(year: int):
    """Loans whose whole outcome lies before ``year``."""
    return F.add_months("observation_date", OUTCOME_MONTHS) < F.lit(dt.date(year, 1, 1))


def predict_year(table: DataFrame, year: int) -> DataFrame:
    """Default probability ``pd`` of the loans observed in ``year``, from a model that knows only earlier outcomes.

    Medians that fill nulls come from the training loans too; a column without any value there is 0."""
    rows = table.select("loan_id", LABEL, "observation_date", *(F.col(c).cast("double").alias(c) for c in INPUTS))
    train = rows.where(complete_before(year))
    filled = prep.impute(rows.where(complete_before(year) | observed_in(year)), numeric=INPUTS, text=[], fit_on=train).fillna(0.0, INPUTS)
    filled = checkpointed(filled)
    model = fit_gbt(filled.where(complete_before(year)), INPUTS)
    return probability(model.transform(filled.where(observed_in(year)))).select("loan_id", LABEL, "pd")


def walk_forward_backtest(table: DataFrame, years_at_once: int = 4) -> DataFrame:
    """How well a model trained before each year tells that year's defaults; ``table`` as from ``observation_date_features``.

    The driver holds one row of counts per calendar year.  The years' models don't depend on each other and are fitted side by side."""
    spark, table = table.sparkSession, checkpointed(table)
    years = [r[0] for r in table.select(F.year("observation_date")).distinct().orderBy(1).collect()]
    count = lambda rows, year, name: [F.count_if(rows & (F.col(LABEL) == label)).alias(f"{name}{label}_{year}") for label in (0, 1)]
    n = table.agg(F.count("*"), *(c for y in years for c in count(complete_before(y), y, "train") + count(observed_in(y), y, "test"))).first()

    def result(year: int) -> tuple:
        good, bad, test_good, test_bad = (n[f"{part}{label}_{year}"] for part in ("train", "test") for label in (0, 1))
        auc = auc_of(predict_year(table, year)) if good and bad and test_good and test_bad else None
        gini, passed = (None, None) if auc is None else (2 * auc - 1, auc >= AUC_GATE)
        return year, good + bad, test_good + test_bad, test_bad / (test_good + test_bad), auc, gini, passed

    with ThreadPoolExecutor(years_at_once) as pool:
        rows = list(pool.map(result, years))
    return spark.createDataFrame(rows, "test_year int, train_rows bigint, test_rows bigint, test_default_rate double, auc double, gini double, gate_passed boolean")


# ---------------------------------------------------------------- jobs

def observation_date_features_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return observation_date_features(Feeds(spark, feeds_dir))


def walk_forward_backtest_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return walk_forward_backtest(observation_date_features(Feeds(spark, feeds_dir)))
