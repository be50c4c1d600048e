"""Current tables that outlive a run: deliveries are merged into them, and other jobs read them.

A table holds the newest version of every key and grows by runs.  Each run writes a folder of its
own, ``run=<number>-<name>``, with the parts of the table that it changed and a log of what its
deliveries did.  A part's newest folder counts.  The delinquency history is kept by month, so a
delivery rewrites only the months that it touches; the other tables have one part.

A run counts once its log is complete, so an interrupted one leaves the table as it was and can be
repeated.  Nothing is ever removed here; folders of runs that no part is read from any more may be
archived.  One run at a time may write a table.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lendlake.session import run_folder
from lendlake.sources.catalog import Feeds
from lendlake.sources.schemas import schema_of
from lendlake.streaming.feeds import file_system

#: Key of each feed that is kept as a current table.
KEPT_KEYS = {
    "customer_master": ["customer_id"],
    "loan_master": ["loan_id"],
    "bureau_refresh": ["customer_id", "bureau_agency", "refresh_cycle"],
    "dpd_history": ["loan_id", "month_end_date"],
    "disbursement_details": ["loan_id", "disbursement_tranche_no"],
}
#: Key column by whose month a table is kept in parts.
PART_DATE = {"dpd_history": "month_end_date"}
DELIVERED = "load_date"
COUNTS = ["delivered", "inserted", "changed", "unchanged"]
LOG_SCHEMA = f"{DELIVERED} date, " + ", ".join(f"{c} bigint" for c in COUNTS)


def _folders(spark: SparkSession, path: str) -> list[str]:
    fs, target = file_system(spark, path)
    return sorted(x.getPath().getName() for x in fs.listStatus(target)) if fs.exists(target) else []


def complete_runs(spark: SparkSession, table_dir: str) -> list[str]:
    """Names of the table's complete runs, oldest first."""
    runs = [x for x in _folders(spark, table_dir) if x.startswith("run=") and "_SUCCESS" in _folders(spark, f"{table_dir}/{x}/log")]
    return sorted(runs, key=lambda x: int(x.removeprefix("run=").split("-")[0]))


def part_folders(spark: SparkSession, table_dir: str) -> dict[str, str]:
    """The newest folder of every part."""
    newest = {}
    for run in complete_runs(spark, table_dir):
        rows = f"{table_dir}/{run}/rows/newest=true"
        newest |= {part: f"{rows}/{part}" for part in _folders(spark, rows)}
    return newest


def read_table(spark: SparkSession, table_dir: str, schema: StructType, parts: Sequence[str] | None = None) -> DataFrame:
    """The current table, or only the named ``parts`` of it; empty before the first delivery."""
    paths = [path for part, path in part_folders(spark, table_dir).items() if parts is None or part in parts]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """What each delivery did when it was applied, one row per run that had rows of it."""
    paths = [f"{table_dir}/{run}/log" for run in complete_runs(spark, table_dir)]
    return spark.read.schema(LOG_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], LOG_SCHEMA)


def merge(current: DataFrame, delivered: DataFrame, keys: Sequence[str], applied: DataFrame) -> DataFrame:
    """Every version of the keys with ``newest`` and ``change``: what its delivery did, null for kept rows and repeats.

    One sort per key tells everything.  A row equal in key and delivery date to the one before it is a
    copy.  A delivery older than a key's kept version comes too late to change it: it is a repeat if its date
    is among the ``applied`` ones, otherwise the key counts as unchanged."""
    values = [c for c in current.columns if c not in (*keys, DELIVERED)]
    dates = applied.select(DELIVERED).distinct().withColumn("_applied", F.lit(True))  # one row per calendar day at most
    rows = current.withColumns({"_kept": F.lit(True), "_applied": F.lit(None).cast("boolean")}).unionByName(
        delivered.select(current.columns).withColumn("_kept", F.lit(False)).join(F.broadcast(dates), DELIVERED, "left"))
    whole = Window.partitionBy(*keys)
    order = whole.orderBy(DELIVERED, F.col("_kept").desc())
    version: Column = F.struct(*values) if values else F.lit(0)
    late = F.col("_kept_on") > F.col(DELIVERED)
    seen = rows.select(
        "*", F.max(F.when(F.col("_kept"), F.col(DELIVERED))).over(whole).alias("_kept_on"),
        F.lag(DELIVERED).over(order).alias("_before"), F.lag(version).over(order).eqNullSafe(version).alias("_same"),
        F.lead(DELIVERED).over(order).isNull().alias("newest"))
    change = (
        F.when(F.col("_kept") | F.col("_before").eqNullSafe(F.col(DELIVERED)) | (late & F.col("_applied").isNotNull()), None)
        .when(late, "unchanged").when(F.col("_before").isNull(), "inserted").when(F.col("_same"), "unchanged").otherwise("changed"))
    return seen.select(*current.columns, "newest", change.alias("change"))


def apply_deliveries(spark: SparkSession, table_dir: str, delivered: DataFrame, keys: Sequence[str], part_date: str | None = None) -> None:
    """Merge rows of one or many deliveries into the table below ``table_dir`` and log what they did.

    The newest delivery of a key wins.  Any order and any split of the rows over runs gives the same
    table, and applying rows again changes nothing.  In the log, a delivery that comes after a newer one can only insert
    keys or leave them as they are."""
    part = F.lit("all") if part_date is None else F.date_format(part_date, "yyyy-MM")
    touched = None if part_date is None else [f"part={r[0]}" for r in delivered.select(part).distinct().collect()]  # calendar months
    current = read_table(spark, table_dir, delivered.schema, touched)
    merged = merge(current, delivered, keys, read_log(spark, table_dir)).withColumn("part", part)
    if part_date is not None:
        merged = merged.hint("rebalance", "newest", "part")
    runs = complete_runs(spark, table_dir)
    number = int(runs[-1].removeprefix("run=").split("-")[0]) + 1 if runs else 1
    run = f"{table_dir}/run={number:06d}-{uuid.uuid4().hex[:8]}"
    merged.write.partitionBy("newest", "part").parquet(f"{run}/rows")
    done = spark.read.schema(StructType([*delivered.schema.fields, StructField("change", StringType())])).parquet(f"{run}/rows").where("change is not null")
    counts = done.groupBy(DELIVERED).agg(F.count("*").alias("delivered"), *(F.count_if(F.col("change") == c).alias(c) for c in COUNTS[1:]))
    counts.coalesce(1).write.parquet(f"{run}/log")


def current_table(spark: SparkSession, kept_dir: str, feed: str) -> DataFrame:
    """The kept current table of ``feed``: its newest version of every key."""
    return read_table(spark, os.path.join(kept_dir, feed), schema_of(feed))


def keep_feed(spark: SparkSession, kept_dir: str, feed: str, delivered: DataFrame) -> DataFrame:
    """Merge rows of ``feed`` into its kept table and return the table."""
    apply_deliveries(spark, os.path.join(kept_dir, feed), delivered, KEPT_KEYS[feed], PART_DATE.get(feed))
    return current_table(spark, kept_dir, feed)


def change_log(spark: SparkSession, kept_dir: str) -> DataFrame:
    """Keys that every delivery of every kept table inserted, changed or repeated, and the table's rows after it."""
    logs = [read_log(spark, os.path.join(kept_dir, feed)).withColumn("table_name", F.lit(feed)) for feed in KEPT_KEYS]
    days = reduce(DataFrame.union, logs).groupBy("table_name", DELIVERED).agg(*(F.sum(c).alias(c) for c in COUNTS))
    so_far = Window.partitionBy("table_name").orderBy(DELIVERED)  # one row per calendar day
    return days.select("table_name", DELIVERED, *COUNTS, F.sum("inserted").over(so_far).alias("table_rows"))


class KeptFeeds(Feeds):
    """The feeds for any job that takes them, with the kept current tables in place of their raw deliveries."""

    def __init__(self, spark: SparkSession, base_dir: str, kept_dir: str):
        super().__init__(spark, base_dir)
        self.kept_dir = kept_dir

    def __getattr__(self, feed: str) -> DataFrame:
        return current_table(self.spark, self.kept_dir, feed) if feed in KEPT_KEYS else super().__getattr__(feed)


def delivery_change_log_job(spark: SparkSession, feeds_dir: str, kept_dir: str | None = None) -> DataFrame:
    """Merge all deliveries in ``feeds_dir`` into the kept tables below ``kept_dir`` (default: new ones) and return the log."""
    kept_dir = kept_dir or run_folder(spark, "kept")
    feeds = Feeds(spark, feeds_dir)
    for feed in KEPT_KEYS:
        keep_feed(spark, kept_dir, feed, getattr(feeds, feed))
    return change_log(spark, kept_dir)
