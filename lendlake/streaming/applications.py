"""Scoring of incoming loan applications as a stream, counted by 30-day window and risk band.

Applications arrive as files; each is de-duplicated on application_id (streaming state), joined
to the static income verification and latest CIBIL features (stream-static joins), scored with the
saved boosted-trees model (loaded once, applied by Spark ML inside the stream), mapped to a score and
policy band, and counted in 30-day tumbling windows aligned to 2019-01-01.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.scoring import band_strict, pd_to_score
from lendlake.plans.features import application_feature_columns, bureau_features, income_verification
from lendlake.plans.modeling import ensure_models, load_gbm, score_with_gbm
from lendlake.session import run_folder
from lendlake.sources.catalog import Feeds
from lendlake.streaming.feeds import feed_stream, state_on_disk

WINDOW_DAYS = 30
WINDOW_ORIGIN = dt.date(2019, 1, 1)


def window_start(date: Column, origin: dt.date = WINDOW_ORIGIN, days: int = WINDOW_DAYS) -> Column:
    """First day of the window that holds ``date``; from dates alone, so the same in any time zone."""
    return F.date_add(F.lit(origin), (F.floor(F.datediff(date, F.lit(origin)) / days) * days).cast("int"))


def application_scores(applications: DataFrame, f: Feeds, model, features: list[str]) -> DataFrame:
    """(application_id, application_date, pd, score, band) for application rows (batch or stream)."""
    apps = applications.dropDuplicates(["application_id"]).where(F.col("application_date").isNotNull())
    feats = application_feature_columns(
        apps.join(income_verification(f.income_documents), "customer_id", "left"), keep=("application_date",)
    )
    bureau = bureau_features(f.bureau_cibil)
    joined = feats.join(bureau, "customer_id", "left")
    scored = score_with_gbm(model, features, joined, ["application_id", "application_date"])
    score = pd_to_score(F.col("pd"))
    return scored.withColumn("score", score).withColumn("band", band_strict(F.col("score")))


def windowed_counts(scored: DataFrame) -> DataFrame:
    start = window_start(F.col("application_date")).alias("window_start")
    return scored.groupBy(start, "band").agg(F.count(F.lit(1)).alias("applications"), F.avg("pd").alias("avg_pd"))


def run_application_scoring(spark: SparkSession, feeds_dir: str, out_dir: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Score every delivered application file and return the windowed counts table."""
    folder = ensure_models(spark, feeds_dir)
    model, features = load_gbm(spark, folder)
    f = Feeds(spark, feeds_dir)
    base = out_dir or run_folder(spark, "application_scoring")
    table = os.path.join(base, "table")
    stream = feed_stream(spark, feeds_dir, "application_form", files_per_batch)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    with state_on_disk(spark):
        query = (
            windowed_counts(application_scores(stream, f, model, features))
            .writeStream.outputMode("complete")
            .foreachBatch(publish)
            .option("checkpointLocation", os.path.join(base, "_checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return spark.read.parquet(table)


def stream_application_scoring_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return run_application_scoring(spark, feeds_dir)
