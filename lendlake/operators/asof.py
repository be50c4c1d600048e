"""As-of join: the latest record that was known on a date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.operators.dedup import latest_per_key


def latest_known(points: DataFrame, records: DataFrame, key: str, on: str, dated: str, ties: Sequence[Column]) -> DataFrame:
    """For each distinct (``key``, ``on``) of ``points``, the newest row of ``records`` dated on or before ``on``.

    Returns ``key``, ``on`` and the columns of ``records``, all null where nothing was known yet.
    Records without a date are never known; of records that share key and date, the first under
    ``ties`` counts.  Points and records are merged in one sort per key instead of being paired.  Both
    sides are first reduced to one row per key and day, so a key that holds many rows brings no
    more than one of each per calendar day to its task.
    """
    columns = [c for c in records.columns if c != key]
    newest = latest_per_key(records.where(F.col(dated).isNotNull()), [key, dated], ties)
    known = newest.select(key, F.col(dated).alias("_day"), F.lit(False).alias("_asked"), F.struct(*columns).alias("_record"))
    asked = points.select(key, F.col(on).alias("_day")).distinct().select(
        key, "_day", F.lit(True).alias("_asked"), F.lit(None).cast(known.schema["_record"].dataType).alias("_record"))
    so_far = Window.partitionBy(key).orderBy("_day", "_asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = known.union(asked).withColumn("_record", F.last("_record", ignorenulls=True).over(so_far))
    return merged.where("_asked").select(key, F.col("_day").alias(on), "_record.*")
