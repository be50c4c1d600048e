"""Data-quality checks over the raw feeds: null profile, primary keys, referential integrity.

Each check is one aggregate per feed (a single scan with map-side combine) and the per-feed rows
are unioned; nothing is collected per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.columns import pct
from lendlake.operators.joins import attach_one_row
from lendlake.sources.catalog import Feeds
from lendlake.sources.schemas import PRIMARY_KEYS, REFERENCES

NULL_CUTOFF_PCT = 5.0


def null_profile_of(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, rows, null_count, null_pct, above_cutoff) for every column of df."""
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"__n_{i}") for i, c in enumerate(cols)],
    )
    long = agg.select(
        "__rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n_{i}").alias("null_count")) for i, c in enumerate(cols)])
        ).alias("__c"),
    )
    return long.select(
        F.lit(table_name).alias("table_name"),
        F.col("__c.column_name").alias("column_name"),
        F.col("__rows").alias("rows"),
        F.col("__c.null_count").alias("null_count"),
        pct(F.col("__c.null_count"), F.col("__rows")).alias("null_pct"),
        (F.col("__c.null_count") * 100 > F.col("__rows") * NULL_CUTOFF_PCT).alias("above_cutoff"),
    )


def null_profile(feeds: Feeds) -> DataFrame:
    """Null profile of every column of every feed that declares a key."""
    return reduce(DataFrame.unionByName, [null_profile_of(getattr(feeds, f), f) for f in PRIMARY_KEYS])


def primary_key_check(df: DataFrame, table_name: str, keys: tuple[str, ...]) -> DataFrame:
    """Rows, null-key rows, distinct keys, duplicated keys and surplus rows of a declared key.

    One grouping on the key (map-side combined, so a hot key costs one row per map task) yields
    every figure: groups with a null key part count as null-key rows, the rest as distinct keys.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__c")).withColumn("__null", any_null)
    stats = per_key.agg(
        F.coalesce(F.sum("__c"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("__null"), F.col("__c"))), F.lit(0)).alias("null_key_rows"),
        F.count(F.when(~F.col("__null"), 1)).alias("distinct_keys"),
        F.count(F.when(~F.col("__null") & (F.col("__c") > 1), 1)).alias("duplicate_keys"),
    )
    return stats.select(
        F.lit(table_name).alias("table_name"),
        F.array(*[F.lit(k) for k in keys]).alias("key_columns"),
        F.col("rows").cast("long").alias("rows"),
        F.col("null_key_rows").cast("long").alias("null_key_rows"),
        "distinct_keys",
        "duplicate_keys",
        (F.col("rows") - F.col("null_key_rows") - F.col("distinct_keys")).cast("long").alias("excess_rows"),
    )


def primary_key_duplicates(feeds: Feeds) -> DataFrame:
    """Declared-key check of every feed."""
    return reduce(
        DataFrame.unionByName, [primary_key_check(getattr(feeds, f), f, keys) for f, keys in PRIMARY_KEYS.items()]
    )


def orphan_check(child: DataFrame, child_table: str, column: str, parent: DataFrame, parent_table: str) -> DataFrame:
    """Rows and distinct ids of a child column with no parent row.

    Child ids are counted per id first (a hot id collapses map-side), then anti-joined to the
    distinct parent ids, so the join sees one row per id on both sides.
    """
    per_id = child.groupBy(F.col(column).alias("__id")).agg(F.count(F.lit(1)).alias("__c"))
    parents = parent.select(F.col(column).alias("__id")).where(F.col("__id").isNotNull()).distinct()
    orphans = per_id.where(F.col("__id").isNotNull()).join(parents, "__id", "left_anti")
    totals = per_id.agg(
        F.coalesce(F.sum("__c"), F.lit(0)).alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("__id").isNull(), F.col("__c"))), F.lit(0)).alias("null_rows"),
    )
    orphan_stats = orphans.agg(
        F.coalesce(F.sum("__c"), F.lit(0)).alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_ids")
    )
    return attach_one_row(totals, orphan_stats).select(
        F.lit(child_table).alias("child_table"),
        F.lit(column).alias("child_column"),
        F.lit(parent_table).alias("parent_table"),
        F.col("child_rows").cast("long").alias("child_rows"),
        F.col("null_rows").cast("long").alias("null_rows"),
        F.col("orphan_rows").cast("long").alias("orphan_rows"),
        F.col("orphan_ids").cast("long").alias("orphan_ids"),
    )


def orphan_references(feeds: Feeds) -> DataFrame:
    """Referential check of every declared child column."""
    return reduce(
        DataFrame.unionByName,
        [orphan_check(getattr(feeds, c), c, col, getattr(feeds, p), p) for c, col, p in REFERENCES],
    )


# ---------------------------------------------------------------- jobs

def null_profile_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return null_profile(Feeds(spark, feeds_dir))


def primary_key_duplicates_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return primary_key_duplicates(Feeds(spark, feeds_dir))


def orphan_references_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return orphan_references(Feeds(spark, feeds_dir))
