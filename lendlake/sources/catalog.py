"""Read the lending feeds from a folder that holds one ``<feed>.parquet`` per feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lendlake.sources.schemas import FEEDS, schema_of


def feed_path(base_dir: str, feed: str, fmt: str = "parquet") -> str:
    return os.path.join(base_dir, f"{feed}.{fmt}")


def read_feed(spark: SparkSession, base_dir: str, feed: str) -> DataFrame:
    """One raw feed with its declared schema (columns pruned and filters pushed by Catalyst)."""
    return spark.read.schema(schema_of(feed)).parquet(feed_path(base_dir, feed))


class Feeds:
    """Lazy accessor for the raw feeds of one folder: ``Feeds(spark, d).loan_master``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, feed: str) -> DataFrame:
        if feed not in FEEDS:
            raise AttributeError(feed)
        return read_feed(self.spark, self.base_dir, feed)

    def register_views(self) -> None:
        """Register every feed as a temp view under its own name."""
        for feed in FEEDS:
            read_feed(self.spark, self.base_dir, feed).createOrReplaceTempView(feed)
