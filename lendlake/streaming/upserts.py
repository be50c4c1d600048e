"""Incremental upsert of a delivery feed into its kept current table with Structured Streaming.

The feed folder is read as a file stream; every micro-batch is merged into the current table
(newest ``load_date`` per key wins).  The stream checkpoint records which deliveries were applied,
so a stopped job resumes without losing or duplicating rows; re-applying a batch after a crash is
harmless because merging rows again changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lendlake.session import run_folder
from lendlake.sources.kept import PART_DATE, apply_deliveries, read_table
from lendlake.sources.schemas import schema_of
from lendlake.streaming.feeds import feed_stream


def merge_feed_incrementally(
    spark: SparkSession,
    feeds_dir: str,
    feed: str,
    keys: Sequence[str],
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply every delivery file of ``feed`` to its current table and return the current table.

    ``out_dir`` holds the table and the stream checkpoint; pass the same folder to resume.
    """
    base = out_dir or run_folder(spark, f"{feed}_current")
    table_dir = os.path.join(base, feed)
    query = (
        feed_stream(spark, feeds_dir, feed, files_per_batch)
        .writeStream.foreachBatch(lambda batch, _: apply_deliveries(spark, table_dir, batch, keys, PART_DATE.get(feed)))
        .option("checkpointLocation", os.path.join(base, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_table(spark, table_dir, schema_of(feed))
