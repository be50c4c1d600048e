"""Typed ingest of the raw feeds: schema enforcement, required-column check, typed tables, load summary.

Every feed is read with its declared schema, so an unparsable value fails the load instead of turning
into a null, written unchanged as a typed parquet table, and summarised in one aggregate: rows,
columns, mean null share, missing columns.  A damaged delivery can be loaded leniently instead: bad
values become null and are reported, and lines without a usable key go to a quarantine table.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.session import run_folder
from lendlake.sources.catalog import Feeds
from lendlake.sources.csv_text import leniently_typed, read_csv, strictly_typed
from lendlake.sources.schemas import FEEDS, REQUIRED_COLUMNS, schema_of

SUMMARY_SCHEMA = (
    "table_name string, status string, rows bigint, columns int, null_pct double, missing_columns array<string>"
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_typed(spark: SparkSession, path: str, feed: str, fmt: str = "parquet") -> DataFrame:
    """A feed with its declared types; declared columns absent from the file are null."""
    schema = schema_of(feed)
    if fmt == "csv":
        return strictly_typed(read_csv(spark, path), schema)
    raw = spark.read.parquet(path)
    present = set(raw.columns)
    return raw.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def file_columns(spark: SparkSession, path: str, fmt: str = "parquet") -> list[str]:
    """Column names the delivered file carries (footer or header only, no data scan)."""
    if fmt == "csv":
        return read_csv(spark, path).columns
    return spark.read.parquet(path).columns


def load_summary(df: DataFrame, feed: str, columns: list[str], missing: list[str]) -> DataFrame:
    """One summary row of a typed feed: rows, columns, mean null share over the delivered columns."""
    columns = [c for c in columns if c in df.columns]  # a delivery may carry columns that no schema declares
    nulls = [F.count(F.when(F.col(c).isNull(), 1)) for c in columns]
    total_nulls = reduce(lambda a, b: a + b, nulls) if nulls else F.lit(0)
    agg = df.agg(F.count(F.lit(1)).alias("rows"), total_nulls.alias("__nulls"))
    status = "FAIL" if missing else "OK"
    cells = F.col("rows") * F.lit(len(columns))
    return agg.select(
        F.lit(feed).alias("table_name"),
        F.lit(status).alias("status"),
        F.col("rows").cast("long").alias("rows"),
        F.lit(len(columns)).cast("int").alias("columns"),
        F.round(F.try_divide(F.col("__nulls").cast("decimal(24,4)") * 100, cells.cast("decimal(24,4)")), 2)
        .cast("double")
        .alias("null_pct"),
        F.array(*[F.lit(c) for c in sorted(missing)]).cast("array<string>").alias("missing_columns"),
    )


def ingest_feeds(spark: SparkSession, source_dir: str, out_dir: str, fmt: str = "parquet") -> tuple[DataFrame, str]:
    """Load every feed, write its typed table under ``out_dir`` and return (summary, run status)."""
    parts = []
    missing_feed = False
    for feed in FEEDS:
        path = os.path.join(source_dir, f"{feed}.{fmt}")
        required = list(REQUIRED_COLUMNS.get(feed, ()))
        if not _exists(spark, path):
            missing_feed = True
            parts.append(
                spark.createDataFrame([(feed, "NOT_FOUND", None, None, None, sorted(required))], SUMMARY_SCHEMA)
            )
            continue
        columns = file_columns(spark, path, fmt)
        missing = [c for c in required if c not in columns]
        typed = read_typed(spark, path, feed, fmt)
        target = os.path.join(out_dir, f"{feed}.parquet")
        typed.write.mode("overwrite").parquet(target)
        parts.append(load_summary(spark.read.parquet(target), feed, columns, missing))
    summary = reduce(DataFrame.unionByName, parts)
    return summary, ("PARTIAL" if missing_feed else "OK")


def table_differences(delivered: DataFrame, feed: DataFrame, table_name: str) -> DataFrame:
    """Rows of each side and rows without a partner on the other one; a row occurring n times needs n partners.

    Both sides are grouped together by all columns, so nulls equal each other and one shuffle tells everything."""
    both = delivered.withColumns({"_csv": F.lit(1), "_feed": F.lit(0)}).unionByName(feed.withColumns({"_csv": F.lit(0), "_feed": F.lit(1)}))
    rows = both.groupBy(feed.columns).agg(F.sum("_csv").alias("_csv"), F.sum("_feed").alias("_feed"))
    nulls = reduce(lambda a, b: a + b, (F.col(c).isNull().cast("long") for c in feed.columns))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    more = lambda a, b: total(F.greatest(F.col(a) - F.col(b), F.lit(0)))
    counts = rows.agg(
        total("_csv").alias("csv_rows"), total(nulls * F.col("_csv")).alias("csv_nulls"), total("_feed").alias("parquet_rows"),
        more("_csv", "_feed").alias("only_in_csv"), more("_feed", "_csv").alias("only_in_parquet"))
    return counts.select(F.lit(table_name).alias("table_name"), "*", F.expr("only_in_csv = 0 and only_in_parquet = 0").alias("matches"))


def check_csv_delivery(spark: SparkSession, csv_dir: str, feeds_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest every feed of ``csv_dir`` (``<feed>.csv``) into typed tables and compare them with the parquet feeds."""
    out_dir, feeds, found = out_dir or run_folder(spark, "csv-ingest"), Feeds(spark, feeds_dir), []
    for feed in FEEDS:
        target = os.path.join(out_dir, f"{feed}.parquet")
        read_typed(spark, os.path.join(csv_dir, f"{feed}.csv"), feed, "csv").write.parquet(target)
        found.append(table_differences(spark.read.parquet(target), getattr(feeds, feed), feed))
    return reduce(DataFrame.union, found)


def load_damaged(lines: DataFrame, feed: str, key: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load a damaged delivery of ``feed``, given as lines of text columns: (typed rows with ``bad_columns``, quarantine).

    Nothing stops the load and no line is lost: a line without a usable ``key`` goes to the quarantine table as
    delivered, every other one to the typed table with null for each bad value."""
    typed = leniently_typed(lines, schema_of(feed))
    rows, quarantine = os.path.join(out_dir, f"{feed}.parquet"), os.path.join(out_dir, f"{feed}_quarantine.parquet")
    typed.where(F.col(key).isNotNull()).drop("line").write.parquet(rows)
    typed.where(F.col(key).isNull()).select("line.*").write.parquet(quarantine)
    return lines.sparkSession.read.parquet(rows), lines.sparkSession.read.parquet(quarantine)


def ingest_lending_sources_job(spark: SparkSession, feeds_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest every feed of ``feeds_dir`` into typed tables and return the load summary."""
    target = out_dir or run_folder(spark, "ingest")
    summary, status = ingest_feeds(spark, feeds_dir, target)
    summary = summary.coalesce(1)
    summary.write.mode("overwrite").json(os.path.join(target, "_load_summary"))
    spark.createDataFrame([(status,)], "run_status string").coalesce(1).write.mode("overwrite").json(
        os.path.join(target, "_run_status")
    )
    return spark.read.schema(SUMMARY_SCHEMA).json(os.path.join(target, "_load_summary"))
