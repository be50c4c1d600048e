"""Default labels: months-on-book window and calendar window, plus the settled / written-off set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.columns import flag
from lendlake.plans.current import current_dpd, current_loans
from lendlake.sources.catalog import Feeds

MOB_WINDOW = (7, 18)
OBSERVATION_MONTHS = 6
PERFORMANCE_END_MONTHS = 18


def bad_loan_ids(settlement: DataFrame, write_off: DataFrame) -> DataFrame:
    """Distinct loans that were settled or written off, with which of the two applies (no full join)."""
    s = settlement.select("loan_id", F.lit(1).alias("__s"), F.lit(0).alias("__w"))
    w = write_off.select("loan_id", F.lit(0).alias("__s"), F.lit(1).alias("__w"))
    return (
        s.unionByName(w)
        .where(F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg((F.max("__s") == 1).alias("settled"), (F.max("__w") == 1).alias("written_off"))
    )


def _with_bad_flags(labels: DataFrame, settlement: DataFrame, write_off: DataFrame) -> DataFrame:
    bad = bad_loan_ids(settlement, write_off)
    return labels.join(bad, "loan_id", "left").withColumn("settlement_flag", flag(F.col("settled"))).withColumn(
        "writeoff_flag", flag(F.col("written_off"))
    )


def target_mob_window(dpd_history: DataFrame, settlement: DataFrame, write_off: DataFrame) -> DataFrame:
    """Label per loan with a current history row at months on book 7..18: 90+ DPD, settled or written off."""
    lo, hi = MOB_WINDOW
    window_rows = current_dpd(dpd_history).where(F.col("mob").between(lo, hi))
    per_loan = window_rows.groupBy("loan_id").agg(F.max(flag(F.col("dpd") >= 90)).alias("dpd90_flag"))
    out = _with_bad_flags(per_loan, settlement, write_off)
    return out.select(
        "loan_id",
        F.col("dpd90_flag").cast("int").alias("dpd90_flag"),
        "settlement_flag",
        "writeoff_flag",
        F.greatest("dpd90_flag", "settlement_flag", "writeoff_flag").cast("int").alias("target_default"),
    )


def target_calendar_window(
    loan_master: DataFrame, dpd_history: DataFrame, settlement: DataFrame, write_off: DataFrame
) -> DataFrame:
    """Label per loan over (disbursement + 6 months, disbursement + 18 months] of calendar time.

    The history is joined to the one-row-per-loan current loans on loan_id with the date window as
    a residual condition, then aggregated on the same loan_id partitioning.
    """
    loans = (
        current_loans(loan_master)
        .where(F.col("disbursement_date").isNotNull())
        .select(
            "loan_id",
            "customer_id",
            F.add_months("disbursement_date", OBSERVATION_MONTHS).alias("observation_date"),
            F.add_months("disbursement_date", PERFORMANCE_END_MONTHS).alias("performance_end_date"),
        )
    )
    d = current_dpd(dpd_history).select("loan_id", "month_end_date", "dpd")
    window_rows = d.join(loans, "loan_id").where(
        (F.col("month_end_date") > F.col("observation_date")) & (F.col("month_end_date") <= F.col("performance_end_date"))
    )
    dpd = F.col("dpd")
    per_loan = window_rows.groupBy("loan_id", "customer_id", "observation_date").agg(
        F.max(flag(dpd >= 30)).alias("dpd30_flag"),
        F.max(flag(dpd >= 60)).alias("dpd60_flag"),
        F.max(flag(dpd >= 90)).alias("dpd90_flag"),
        F.coalesce(F.max(dpd), F.lit(0)).alias("max_dpd_in_window"),
    )
    out = _with_bad_flags(per_loan, settlement, write_off)
    return out.select(
        "loan_id",
        "customer_id",
        "observation_date",
        F.col("dpd30_flag").cast("int").alias("dpd30_flag"),
        F.col("dpd60_flag").cast("int").alias("dpd60_flag"),
        F.col("dpd90_flag").cast("int").alias("dpd90_flag"),
        F.col("max_dpd_in_window").cast("int").alias("max_dpd_in_window"),
        "settlement_flag",
        "writeoff_flag",
        F.greatest("dpd90_flag", "settlement_flag", "writeoff_flag").cast("int").alias("target_default"),
    )


def loans_with_performance(loan_master: DataFrame, dpd_history: DataFrame) -> DataFrame:
    """Current loans with delinquency history: distinct months reported, first and last month."""
    months = dpd_history.select("loan_id", "month_end_date").distinct()
    per_loan = months.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("months_reported"),
        F.min("month_end_date").alias("first_month"),
        F.max("month_end_date").alias("last_month"),
    )
    loans = current_loans(loan_master).select("loan_id", "customer_id", "product_code")
    return loans.join(per_loan, "loan_id").select(
        "loan_id", "customer_id", "product_code", "months_reported", "first_month", "last_month"
    )


# ---------------------------------------------------------------- jobs

def target_mob_window_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Default label over months on book 7 to 18."""
    f = Feeds(spark, feeds_dir)
    return target_mob_window(f.dpd_history, f.settlement_cases, f.write_off_data)


def target_calendar_window_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Default label over the calendar window six to eighteen months after disbursement."""
    f = Feeds(spark, feeds_dir)
    return target_calendar_window(f.loan_master, f.dpd_history, f.settlement_cases, f.write_off_data)


def bad_loan_ids_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Settled or written-off loans."""
    f = Feeds(spark, feeds_dir)
    return bad_loan_ids(f.settlement_cases, f.write_off_data)


def loans_with_performance_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Current loans that have delinquency history."""
    f = Feeds(spark, feeds_dir)
    return loans_with_performance(f.loan_master, f.dpd_history)
