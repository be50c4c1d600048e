"""Early warning from the repayment feed: loans that bounce three or more presentments in a row.

Every micro-batch is merged into a kept table of presentments, one row per transaction however often
it is sent.  The streaks of the loans in the batch are then found anew, so late rows may lengthen,
join, split or end streaks that were already reported; those of all other loans are carried over.
Each batch writes its streaks to a folder of its own, and the newest complete one is the current table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.session import run_folder
from lendlake.sources.kept import apply_deliveries, read_table
from lendlake.sources.schemas import schema_of
from lendlake.streaming.feeds import feed_stream, file_system

#: Bounced presentments in a row that make a streak.
SHORTEST = 3
MONEY = "decimal(28,2)"


def presentments(transactions: DataFrame) -> DataFrame:
    """Dated instalment presentments (batch or stream); re-sent ones are still in."""
    rows = transactions.where((F.upper(F.trim("txn_type")) == "EMI") & F.col("txn_date").isNotNull())
    return rows.select("loan_id", "txn_id", "txn_date", "txn_amount", "bounce_flag", "load_date")


def bounce_streaks(presented: DataFrame) -> DataFrame:
    """The longest possible runs of ``SHORTEST`` or more bounced presentments per loan.

    ``presented`` has one row per transaction.  A day's presentments are first folded into runs, each
    a paid presentment and the bounces behind it.  Only a day's first and last run can belong to a
    streak that spans days, so a pooled account with many presentments brings two rows per day to the
    task that joins them.
    """
    bounced = F.coalesce("bounce_flag", F.lit(False))
    day = Window.partitionBy("loan_id", "txn_date")
    numbered = presented.withColumn("bounced", bounced).select(
        "*", F.count_if(~F.col("bounced")).over(day.orderBy("txn_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("run"),
        F.count_if(~F.col("bounced")).over(day).alias("last_run"))
    when_bounced = lambda name: F.when(F.col("bounced"), F.col(name))
    runs = numbered.groupBy("loan_id", "txn_date", "run", "last_run").agg(
        F.min(when_bounced("txn_id")).alias("first_txn_id"), F.count_if("bounced").alias("bounces"), F.sum(when_bounced("txn_amount")).cast(MONEY).alias("amount"))
    inside = (F.col("run") > 0) & (F.col("run") < F.col("last_run"))

    # A run behind a paid presentment begins a new streak; a day's run without one goes on with the last.
    so_far = Window.partitionBy("loan_id").orderBy("txn_date", "run").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begins = F.count_if(F.col("run") > 0)
    joined = runs.where(~inside).select("*", begins.over(so_far).alias("streak"), begins.over(Window.partitionBy("loan_id")).alias("last_streak"))
    date = F.when(F.col("bounces") > 0, F.col("txn_date"))
    first = F.min(F.when(F.col("bounces") > 0, F.struct("txn_date", "first_txn_id")))
    amount = lambda value: F.coalesce(value, F.lit(0)).cast(MONEY).alias("bounced_amount")
    across = joined.groupBy("loan_id", "streak", "last_streak").agg(
        first.alias("first"), F.max(date).alias("last_date"), F.sum("bounces").alias("bounces"), F.sum("amount").alias("amount")).select(
        "loan_id", "first.first_txn_id", F.col("first.txn_date").alias("first_date"), "last_date", "bounces", amount(F.col("amount")),
        (F.col("streak") == F.col("last_streak")).alias("ongoing"))
    within = runs.where(inside).select(
        "loan_id", "first_txn_id", F.col("txn_date").alias("first_date"), F.col("txn_date").alias("last_date"), "bounces", amount(F.col("amount")), F.lit(False).alias("ongoing"))
    return across.union(within).where(F.col("bounces") >= SHORTEST)


def newest_streaks(spark: SparkSession, folder: str) -> DataFrame | None:
    """The streaks that the last complete batch wrote, or None before the first."""
    fs, target = file_system(spark, folder)
    written = sorted(x.getPath().getName() for x in fs.listStatus(target)) if fs.exists(target) else []
    done = [x for x in written if fs.exists(file_system(spark, f"{folder}/{x}/_SUCCESS")[1])]
    return spark.read.parquet(f"{folder}/{done[-1]}") if done else None


def run_streak_monitor(spark: SparkSession, feeds_dir: str, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Run the monitor over every delivered file and return the current streaks.

    ``out_dir`` holds the tables and the checkpoint; pass the same folder to resume.  A batch that is
    repeated after a crash changes nothing."""
    base = out_dir or run_folder(spark, "bounce_streaks")
    kept, table = os.path.join(base, "presentments"), os.path.join(base, "streaks")

    def update(batch: DataFrame, batch_id: int) -> None:
        apply_deliveries(spark, kept, batch, ["txn_id", "txn_date"], "txn_date")
        loans = batch.select("loan_id").distinct()
        found = bounce_streaks(read_table(spark, kept, batch.schema).join(loans, "loan_id", "left_semi"))
        before = newest_streaks(spark, table)
        if before is not None:
            found = found.union(before.join(loans, "loan_id", "left_anti").select(found.columns))
        found.write.parquet(f"{table}/{batch_id:09d}-{uuid.uuid4().hex[:8]}")

    query = (
        presentments(feed_stream(spark, feeds_dir, "repayment_transactions", files_per_batch))
        .writeStream.foreachBatch(update)
        .option("checkpointLocation", os.path.join(base, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    current = newest_streaks(spark, table)
    return bounce_streaks(presentments(spark.createDataFrame([], schema_of("repayment_transactions")))) if current is None else current


def stream_bounce_streaks_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return run_streak_monitor(spark, feeds_dir)
