"""Latest record per key, and merging deliveries of a snapshot feed.

``latest_per_key`` is a ``row_number() == 1`` filter, which Catalyst plans as a WindowGroupLimit
both before and after the shuffle: every map task keeps only its best row per key, so a key that
holds a large share of the rows is reduced locally before it crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per ``keys`` under the sort ``order`` (e.g. ``F.col('load_date').desc()``).

    Ties under ``order`` pick an arbitrary row, so callers add tie keys until the order is total or
    the tied rows are identical.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def newest_delivery(df: DataFrame, keys: Sequence[str], delivered: str = "load_date") -> DataFrame:
    """One row per key: the row with the greatest delivery date (rows tied on it are identical copies)."""
    return latest_per_key(df, keys, [F.col(delivered).desc()])


def merge_deliveries(current: DataFrame | None, delivery: DataFrame, keys: Sequence[str],
                     delivered: str = "load_date") -> DataFrame:
    """Upsert a delivery into the current table: newest delivery date wins per key.

    Merging in any order or batch split, or merging a delivery again, gives the same table.
    """
    combined = delivery if current is None else current.unionByName(delivery)
    return newest_delivery(combined, keys, delivered)
