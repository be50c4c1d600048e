"""A delivered feed as a file stream, whether it is one file or a folder of files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lendlake.sources.catalog import feed_path
from lendlake.sources.schemas import schema_of


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as its object."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, unless the session names a store itself.

    Spark's default store holds all state in memory and copies it for every batch."""
    if spark.conf.get(STATE_STORE, None) is not None:
        yield
        return
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE)


def feed_stream(spark: SparkSession, feeds_dir: str, feed: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream every file of ``feed``.

    All files that have arrived since the last batch go into the next one, so catching up costs one
    pass however many files there are.  ``files_per_batch`` cuts them into more batches.

    A folder is streamed itself.  Spark can't stream a single file, so for one the folder around it
    is streamed and only the file's exact name is let through."""
    path = feed_path(feeds_dir, feed)
    reader = spark.readStream.schema(schema_of(feed))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fs, target = file_system(spark, path)
    if fs.getFileStatus(target).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", target.getName()).parquet(feeds_dir)
