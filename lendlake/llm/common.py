"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A word: a run of characters that are neither a blank nor an ASCII control space.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def sha256(text: Column) -> Column:
    """Lowercase hex digest of a string's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: T.StructType | str) -> DataFrame:
    """Apply ``function`` to each Arrow record batch; it may return None for no rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = function(batch)
            if made is not None:
                yield made

    return df.mapInArrow(run, schema)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def mark_likely(df: DataFrame, ids: DataFrame, column: str, mark: str, buckets: int = 256) -> DataFrame:
    """``df`` with the boolean ``mark``: whether ``column`` may be in ``ids``; it surely isn't where that is false.

    The ids are hashed into ``buckets`` bitmaps of 32,768 bits, 1 MB in all for any number of ids.
    The more ids, the more others are marked too."""
    place = F.pmod(F.xxhash64(column, F.lit(1)), F.lit(buckets * 32768))
    bucket, bit = F.floor(place / 32768).cast("int"), place % 32768
    maps = ids.select(bucket.alias("_bucket"), bit.alias("_bit")).groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = df.withColumn("_bucket", bucket).join(F.broadcast(maps), "_bucket", "left")
    return marked.select(*df.columns, F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False)).alias(mark))


def likely_in(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` may be in ``ids``; a join behind it then shuffles fewer.

    No row whose id is there is lost."""
    return mark_likely(df, ids, column, "_likely").where("_likely").select(df.columns)
