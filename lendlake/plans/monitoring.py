"""Monthly model monitoring: score stability, discrimination, default rate and feature drift.

Both populations are scored with the saved boosted-trees model; drift runs over every model input
at once (one unpivot, one grouped PSI and one grouped two-sample KS), and the report is one row
written as JSON under ``run=yyyyMM`` and ``latest``, next to the run's drift table.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.functions.columns import monitoring_ks_status, pct, psi_action, psi_status
from lendlake.operators import stats
from lendlake.operators.joins import attach_one_row
from lendlake.plans.dataset import build_model_dataset
from lendlake.plans.modeling import ID, LABEL, ensure_models, load_gbm, score_with_gbm
from lendlake.plans.validation import drift_report
from lendlake.session import checkpointed, work_dir
from lendlake.sources.catalog import Feeds

TOP_DRIFTING = 10


def monitoring_folder(spark: SparkSession, feeds_dir: str) -> str:
    key = hashlib.sha1(os.path.abspath(feeds_dir).encode()).hexdigest()[:16]
    return os.path.join(work_dir(spark), "monitoring", key)


def monthly_report(baseline: DataFrame, current: DataFrame, features: list[str], run_month: dt.date) -> tuple[DataFrame, DataFrame]:
    """(report row, drift table) for two scored populations with label, pd and the model inputs."""
    b = baseline.select(F.lit("pd").alias("feature"), F.col("pd").alias("value"))
    c = current.select(F.lit("pd").alias("feature"), F.col("pd").alias("value"))
    psi = stats.psi_by_group(b, c, "feature", "value").select(F.col("psi").alias("__psi"))
    ks = stats.ks_from_roc(stats.roc_points(current, LABEL, "pd")).select(F.col("ks").alias("__ks"))
    sizes = attach_one_row(
        baseline.agg(F.count(F.lit(1)).alias("baseline_rows")),
        current.agg(
            F.count(F.lit(1)).alias("current_rows"),
            F.sum(F.col(LABEL).cast("long")).alias("__bads"),
        ),
    )
    drift = checkpointed(drift_report(baseline, current, features))
    ranked = drift.withColumn("__rank", F.row_number().over(Window.orderBy(F.col("psi").desc(), "feature")))
    # one row per model input, a bounded table
    summary = ranked.agg(
        F.count(F.lit(1)).cast("int").alias("features_checked"),
        F.count(F.when(F.col("alert"), 1)).cast("int").alias("drift_alerts"),
        F.transform(
            F.array_sort(
                F.collect_list(
                    F.when(
                        F.col("__rank") <= TOP_DRIFTING,
                        F.struct("__rank", "feature", "psi", "status", "ks_pval", "alert"),
                    )
                )
            ),
            lambda s: F.struct(
                s["feature"].alias("feature"), s["psi"].alias("psi"), s["status"].alias("status"),
                s["ks_pval"].alias("ks_pval"), s["alert"].alias("alert"),
            ),
        ).alias("top_drifting"),
    )
    row = attach_one_row(attach_one_row(attach_one_row(sizes, psi), ks), summary)
    report = row.select(
        F.lit(run_month.strftime("%Y%m")).alias("run_label"),
        "baseline_rows",
        "current_rows",
        F.round("__psi", 4).alias("score_psi"),
        psi_status(F.col("__psi")).alias("score_psi_status"),
        F.round("__ks", 4).alias("ks"),
        monitoring_ks_status(F.col("__ks")).alias("ks_status"),
        pct("__bads", "current_rows").alias("default_rate_pct"),
        "features_checked",
        "drift_alerts",
        psi_action(F.col("__psi")).alias("action_required"),
        "top_drifting",
    )
    return report, drift


def monthly_monitoring_report(
    spark: SparkSession,
    feeds_dir: str,
    baseline: DataFrame | None = None,
    current: DataFrame | None = None,
    run_month: dt.date | None = None,
) -> DataFrame:
    """Score both populations (default: the whole modelling table) and write the monthly report."""
    table = build_model_dataset(Feeds(spark, feeds_dir))
    folder = ensure_models(spark, feeds_dir, table=table)
    model, features = load_gbm(spark, folder)
    baseline = table if baseline is None else baseline
    current = table if current is None else current
    keep = [ID, LABEL, *[c for c in features]]
    scored_b = checkpointed(score_with_gbm(model, features, baseline, keep))
    scored_c = scored_b if current is baseline else checkpointed(score_with_gbm(model, features, current, keep))
    month = run_month or dt.date.today()
    report, drift = monthly_report(scored_b, scored_c, features, month)
    report = checkpointed(report)
    out = monitoring_folder(spark, feeds_dir)
    label = month.strftime("%Y%m")
    report.coalesce(1).write.mode("overwrite").json(os.path.join(out, f"run={label}", "report"))
    report.coalesce(1).write.mode("overwrite").json(os.path.join(out, "latest", "report"))
    drift.coalesce(1).write.mode("overwrite").parquet(os.path.join(out, f"run={label}", "drift"))
    return report


def monthly_monitoring_report_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return monthly_monitoring_report(spark, feeds_dir)
