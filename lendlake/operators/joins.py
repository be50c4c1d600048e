"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a single-row global aggregate to every row of ``df``.

    ``one_row`` must be a global aggregate (exactly one row), so broadcasting it is bounded; it is
    joined on a constant key and adds no shuffle to ``df``.
    """
    left = df.withColumn("__one", F.lit(1))
    right = F.broadcast(one_row.withColumn("__one", F.lit(1)))
    return left.join(right, "__one").drop("__one")
