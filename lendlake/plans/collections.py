"""Disbursement, collection and rating-drift reports over the delivered feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.operators.dedup import latest_per_key, newest_delivery
from lendlake.plans.current import current_dpd, current_loans
from lendlake.sources.catalog import Feeds, feed_path

TRANCHE = ["loan_id", "disbursement_tranche_no"]
MONEY = "decimal(28,2)"


def latest_tranche_per_loan(tranches: DataFrame) -> DataFrame:
    """The highest-numbered tranche of each loan, in its newest delivery."""
    return latest_per_key(tranches, ["loan_id"], [F.col("disbursement_tranche_no").desc(), F.col("load_date").desc()])


def disbursement_reconciliation(loan_master: DataFrame, tranches: DataFrame) -> DataFrame:
    """Disbursed tranches of every loan against its sanctioned amount, with a status."""
    per_loan = newest_delivery(tranches, TRANCHE).groupBy("loan_id").agg(
        F.count("*").alias("tranches"), F.max("disbursement_tranche_no").alias("highest_tranche"),
        F.sum("disbursed_amount").alias("paid"), F.max("disbursement_date").alias("last_disbursement_date"),
        F.count_if(F.col("disbursement_tranche_no") >= 1).alias("numbered"), F.count_if(F.col("disbursed_amount").isNull()).alias("without_amount"))
    loans = current_loans(loan_master).select("loan_id", "sanction_amount", F.lit(True).alias("known"))
    paid = F.coalesce("paid", F.lit(0)).cast(MONEY)
    difference = (paid - F.col("sanction_amount")).cast(MONEY)
    status = (
        F.when(F.col("known").isNull(), "UNKNOWN_LOAN").when(F.col("tranches").isNull(), "NOT_DISBURSED")
        .when((F.col("numbered") < F.col("highest_tranche")) | (F.col("without_amount") > 0), "INCOMPLETE")
        .when(difference > 0, "OVER").when(difference < 0, "PARTIAL").otherwise("FULL"))
    return loans.join(per_loan, "loan_id", "full").select(
        "loan_id", "sanction_amount", F.coalesce("tranches", F.lit(0)).cast("long").alias("tranches"), "highest_tranche",
        paid.alias("disbursed_amount"), difference.alias("difference"), "last_disbursement_date", status.alias("status"))


def dpd_bucket(dpd: Column) -> Column:
    return (
        F.when(dpd.isNull(), "UNKNOWN").when(dpd <= 0, "0").when(dpd < 30, "1-29").when(dpd < 60, "30-59").when(dpd < 90, "60-89").otherwise("90+"))


def dpd_roll_rates(dpd_history: DataFrame) -> DataFrame:
    """Loans per month that moved from one delinquency bucket to another since the month before.

    Every state is also sent one month ahead, so a month meets the one before it in one grouping
    by loan and month and no window runs over a loan's whole history."""
    month = F.trunc("month_end_date", "month").alias("month")
    states = latest_per_key(current_dpd(dpd_history).select("loan_id", month, "month_end_date", "dpd"), ["loan_id", "month"], [F.col("month_end_date").desc()])
    now = states.select("loan_id", "month", dpd_bucket(F.col("dpd")).alias("to_bucket"), F.lit(None).cast("string").alias("from_bucket"))
    ahead = now.select("loan_id", F.add_months("month", 1).alias("month"), F.lit(None).cast("string").alias("to_bucket"), F.col("to_bucket").alias("from_bucket"))
    moved = now.union(ahead).groupBy("loan_id", "month").agg(F.max("from_bucket").alias("from_bucket"), F.max("to_bucket").alias("to_bucket"))
    counts = moved.where("from_bucket is not null and to_bucket is not null").groupBy("month", "from_bucket", "to_bucket").agg(F.count("*").alias("loans"))
    return counts.withColumn("roll_rate", F.col("loans") / F.sum("loans").over(Window.partitionBy("month", "from_bucket")))


def emi_collection_by_month(loan_master: DataFrame, dpd_history: DataFrame, transactions: DataFrame) -> DataFrame:
    """Instalments due against instalments collected per month and product."""
    due = current_dpd(dpd_history).where("emi_due > 0").groupBy("loan_id", F.trunc("month_end_date", "month").alias("month")).agg(F.sum("emi_due").alias("due"))
    emis = transactions.where((F.upper(F.trim("txn_type")) == "EMI") & ~F.coalesce("bounce_flag", F.lit(False)) & F.col("txn_date").isNotNull())
    once = emis.groupBy("txn_id").agg(F.first(F.struct("loan_id", "txn_date", "txn_amount")).alias("t")).select("t.*")
    paid = once.groupBy("loan_id", F.trunc("txn_date", "month").alias("month")).agg(F.coalesce(F.sum("txn_amount"), F.lit(0)).alias("paid"))
    both = due.join(paid, ["loan_id", "month"], "full").join(current_loans(loan_master).select("loan_id", "product_code"), "loan_id", "left")
    got, owed = F.coalesce("paid", F.lit(0)), F.col("due").isNotNull()
    short = owed & (got < F.col("due"))
    total = lambda condition, value: F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast(MONEY)
    return both.groupBy("month", "product_code").agg(
        F.count("due").alias("loans_due"), total(owed, F.col("due")).alias("due_amount"), total(owed, got).alias("paid_amount"),
        total(~owed, got).alias("unmatched_amount"), F.count_if(short).alias("short_loans"), total(short, F.col("due") - got).alias("shortfall"),
    ).withColumn("efficiency_pct", F.try_divide(F.col("paid_amount").cast("double") * 100, F.col("due_amount").cast("double")))


#: Risk bands and their scores, both ends included; all other scores are band D.
BANDS = {"A1": (750, 900), "A2": (700, 749), "B1": (650, 699), "B2": (600, 649), "C": (550, 599)}


def scored_band_migration(score_runs: DataFrame) -> DataFrame:
    """Loans per pair of risk bands between each scoring run and the same model's run before it."""
    band = F.lit("D")
    for name, (low, high) in BANDS.items():
        band = F.when(F.col("score").between(low, high), name).otherwise(band)
    scores = newest_delivery(score_runs, ["model_version", "run_date", "loan_id"]).select("model_version", "run_date", "loan_id", band.alias("band"))
    dates = scores.select("model_version", "run_date").distinct()
    by_model = Window.partitionBy("model_version").orderBy("run_date")  # one row per run
    runs = dates.select("*", F.lag("run_date").over(by_model).alias("previous_run_date"), F.lead("run_date").over(by_model).alias("next"))
    known = scores.join(runs, ["model_version", "run_date"])
    empty = F.lit(None).cast("string")
    now = known.where("previous_run_date is not null").select("model_version", "run_date", "previous_run_date", "loan_id", empty.alias("previous_band"), F.col("band").alias("current_band"))
    before = known.where("next is not null").select("model_version", F.col("next").alias("run_date"), F.col("run_date").alias("previous_run_date"), "loan_id", F.col("band").alias("previous_band"), empty.alias("current_band"))
    run = ["model_version", "run_date", "previous_run_date"]
    pairs = now.union(before).groupBy(*run, "loan_id").agg(F.max("previous_band").alias("previous_band"), F.max("current_band").alias("current_band"))
    counts = pairs.groupBy(*run, "previous_band", "current_band").agg(F.count("*").alias("loans"))
    return counts.withColumn("share", F.col("loans") / F.sum("loans").over(Window.partitionBy(*run, "previous_band")))


def latest_tranche_per_loan_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return latest_tranche_per_loan(Feeds(spark, feeds_dir).disbursement_details)


def disbursement_reconciliation_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return disbursement_reconciliation(f.loan_master, f.disbursement_details)


def dpd_roll_rates_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return dpd_roll_rates(Feeds(spark, feeds_dir).dpd_history)


def emi_collection_by_month_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return emi_collection_by_month(f.loan_master, f.dpd_history, f.repayment_transactions)


def scored_band_migration_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return scored_band_migration(spark.read.parquet(feed_path(feeds_dir, "score_runs")))
