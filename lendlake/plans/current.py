"""Current-state tables: one row per key from feeds that deliver snapshots, restatements and copies.

Each ``*_table`` function is a pure DataFrame transform used by the feature jobs; each ``*_job``
function takes (spark, feeds folder), and the upsert jobs also write the current table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.dedup import latest_per_key, newest_delivery
from lendlake.session import run_folder
from lendlake.sources.catalog import Feeds
from lendlake.sources.kept import keep_feed


# ---------------------------------------------------------------- transforms

def current_loans(loan_master: DataFrame) -> DataFrame:
    """One row per loan_id from the daily snapshots, the newest load_date winning."""
    return newest_delivery(loan_master, ["loan_id"])


def current_customers(customer_master: DataFrame) -> DataFrame:
    """One row per customer_id, the latest delivered record winning."""
    return newest_delivery(customer_master, ["customer_id"])


def current_dpd(dpd_history: DataFrame) -> DataFrame:
    """One row per (loan_id, month_end_date): the newest delivery (restatements supersede)."""
    return newest_delivery(dpd_history, ["loan_id", "month_end_date"])


def latest_application(application_form: DataFrame) -> DataFrame:
    """Each customer's latest application; a null date ranks as latest; same-day ties go to the larger id."""
    return latest_per_key(
        application_form,
        ["customer_id"],
        [F.col("application_date").desc_nulls_first(), F.col("application_id").desc()],
    )


def latest_dpd(dpd_history: DataFrame) -> DataFrame:
    """Each loan's latest reported month, the newest delivery of that month winning."""
    return latest_per_key(dpd_history, ["loan_id"], [F.col("month_end_date").desc(), F.col("load_date").desc()])


def latest_portfolio(portfolio: DataFrame) -> DataFrame:
    """Each loan's latest monthly balance snapshot."""
    return latest_per_key(portfolio, ["loan_id"], [F.col("month_end_date").desc(), F.col("load_date").desc()])


def latest_txn(transactions: DataFrame) -> DataFrame:
    """Each loan's most recent transaction; a null date ranks as latest; ties go to the larger txn_id.

    The row_number filter is planned as a partial WindowGroupLimit ahead of the shuffle, so the
    pooled account that holds many transactions sends one row per map task, not all of its rows.
    """
    return latest_per_key(
        transactions, ["loan_id"], [F.col("txn_date").desc_nulls_first(), F.col("txn_id").desc()]
    )


def latest_refresh(refresh: DataFrame) -> DataFrame:
    """Each customer's most recent bureau refresh across agencies.

    Order: pull date (null first), refresh cycle descending, agency ascending, load date descending.
    """
    return latest_per_key(
        refresh,
        ["customer_id"],
        [
            F.col("bureau_pull_date").desc_nulls_first(),
            F.col("refresh_cycle").desc(),
            F.col("bureau_agency").asc(),
            F.col("load_date").desc(),
        ],
    )


def latest_cibil_pull(bureau: DataFrame) -> DataFrame:
    """Each customer's latest CIBIL pull: pull date, then load date, then highest score (nulls last)."""
    cibil = bureau.where(F.upper(F.trim(F.col("bureau_agency"))) == "CIBIL")
    return latest_per_key(
        cibil,
        ["customer_id"],
        [
            F.col("bureau_pull_date").desc(),
            F.col("load_date").desc(),
            F.col("bureau_score").desc_nulls_last(),
        ],
    )


def latest_statement(bank: DataFrame) -> DataFrame:
    """Each customer's latest statement: end date, then load date, then largest average credit."""
    return latest_per_key(
        bank,
        ["customer_id"],
        [
            F.col("statement_end_date").desc(),
            F.col("load_date").desc(),
            F.col("avg_monthly_credit").desc_nulls_last(),
        ],
    )


# ---------------------------------------------------------------- jobs

def _write_current(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    path = os.path.join(out_dir or run_folder(spark, name), name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def upsert_loan_master_job(spark: SparkSession, feeds_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the delivered snapshots into the kept loan table below ``out_dir`` (default: a new one) and return it."""
    return keep_feed(spark, out_dir or run_folder(spark, "kept"), "loan_master", Feeds(spark, feeds_dir).loan_master)


def latest_customer_record_job(spark: SparkSession, feeds_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current customer table (latest delivered record per customer) and return it."""
    customers = Feeds(spark, feeds_dir).customer_master
    return _write_current(spark, current_customers(customers), "customer_master_current", out_dir)


def upsert_dpd_history_job(spark: SparkSession, feeds_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge every delivery of the delinquency feed into one row per (loan, month) and write it."""
    from lendlake.streaming.upserts import merge_feed_incrementally

    return merge_feed_incrementally(
        spark, feeds_dir, "dpd_history", ["loan_id", "month_end_date"], out_dir=out_dir
    )


def latest_application_per_customer_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return latest_application(Feeds(spark, feeds_dir).application_form)


def latest_dpd_per_loan_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return latest_dpd(Feeds(spark, feeds_dir).dpd_history)


def latest_portfolio_per_loan_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return latest_portfolio(Feeds(spark, feeds_dir).account_portfolio_monthly)


def latest_txn_per_loan_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return latest_txn(Feeds(spark, feeds_dir).repayment_transactions)


def latest_refresh_per_customer_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return latest_refresh(Feeds(spark, feeds_dir).bureau_refresh)
