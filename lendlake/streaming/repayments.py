"""Continuous bounce monitor over the repayment feed.

The feed is read as a file stream; re-sent transactions are dropped on txn_id with streaming
state (so a re-send in a later delivery is still recognised), and presentments, bounces and bounced
amounts are counted per (month, payment mode).  Late rows update their month however late they
arrive; the state store and checkpoint make a restart resume without double counting.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.columns import norm_text, pct
from lendlake.session import run_folder
from lendlake.streaming.feeds import feed_stream, state_on_disk


def bounce_counts(transactions: DataFrame) -> DataFrame:
    """Counts per (txn_month, payment_mode) of de-duplicated, dated transactions (batch or stream)."""
    rows = transactions.dropDuplicates(["txn_id"]).where(F.col("txn_date").isNotNull())
    return rows.groupBy(
        F.trunc("txn_date", "month").alias("txn_month"), norm_text("payment_mode").alias("payment_mode")
    ).agg(
        F.count(F.lit(1)).alias("txns"),
        F.count(F.when(F.col("bounce_flag"), 1)).alias("bounces"),
        F.coalesce(F.sum(F.when(F.col("bounce_flag"), F.col("txn_amount"))), F.lit(0)).cast("decimal(28,2)").alias(
            "bounced_amount"
        ),
    )


def with_rate(counts: DataFrame) -> DataFrame:
    return counts.select(
        "txn_month", "payment_mode", "txns", "bounces", pct("bounces", "txns").alias("bounce_rate_pct"), "bounced_amount"
    )


def run_bounce_monitor(spark: SparkSession, feeds_dir: str, out_dir: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Run the monitor over every delivered file and return the result table.

    ``out_dir`` holds the result table and the checkpoint; pass the same folder to resume.
    """
    base = out_dir or run_folder(spark, "bounce_monitor")
    table = os.path.join(base, "table")
    stream = feed_stream(spark, feeds_dir, "repayment_transactions", files_per_batch)

    def publish(batch: DataFrame, batch_id: int) -> None:
        # complete mode hands over every (month, mode) group; the table is replaced as a whole
        with_rate(batch).write.mode("overwrite").parquet(table)

    with state_on_disk(spark):
        query = (
            bounce_counts(stream)
            .writeStream.outputMode("complete")
            .foreachBatch(publish)
            .option("checkpointLocation", os.path.join(base, "_checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return spark.read.parquet(table)


def stream_repayment_bounce_monitor_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return run_bounce_monitor(spark, feeds_dir)
