"""The five batch steps with restart: ingest, features, training, scoring, monitoring.

Each step writes its output below one work folder; a later step run in another invocation reads
what an earlier one wrote.  Every run appends its step rows to the work folder's run log.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import traceback
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.plans.dataset import build_model_dataset
from lendlake.plans.modeling import ID, LABEL, load_gbm, score_with_gbm, train_pd_models
from lendlake.plans.monitoring import monthly_report
from lendlake.functions.scoring import band_attributes, band_strict, pd_to_score
from lendlake.session import checkpointed, run_folder
from lendlake.sources.catalog import Feeds
from lendlake.sources.ingest import SUMMARY_SCHEMA, ingest_feeds

STEP_NAMES = {
    1: "Data Ingestion",
    2: "Feature Engineering",
    3: "Model Training",
    4: "Scoring Engine",
    5: "Monitoring",
}
LOG_SCHEMA = "step int, name string, status string, duration_s double, detail string"


class Skipped(Exception):
    """A step whose input is neither produced in this run nor found on storage."""


def parse_steps(spec: str | None) -> list[int]:
    """'1-5' (default), 'from n' (n..5), 'only n' (n), or a comma list."""
    if not spec:
        return [1, 2, 3, 4, 5]
    spec = spec.strip().lower()
    if spec.startswith("from"):
        return list(range(int(spec.split()[1]), 6))
    if spec.startswith("only"):
        return [int(spec.split()[1])]
    if "-" in spec:
        a, b = spec.split("-")
        return list(range(int(a), int(b) + 1))
    return sorted({int(x) for x in spec.split(",")})


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def run_steps(spark: SparkSession, feeds_dir: str, work: str, steps: str | None = None,
              run_month: dt.date | None = None, cv: bool = False) -> DataFrame:
    """Run the chosen steps against ``work`` and return this invocation's run-log rows."""
    typed = os.path.join(work, "typed")
    table_path = os.path.join(work, "model_dataset")
    models = os.path.join(work, "models")
    chosen = parse_steps(steps)

    def done(path: str) -> bool:
        return _exists(spark, os.path.join(path, "_SUCCESS"))

    @cache
    def scored_loans() -> tuple[DataFrame, list[str]]:
        """Every loan with its label, inputs and probability, and the names of the inputs.

        Scoring and monitoring share it if both run; the report reads it several times."""
        model, features = load_gbm(spark, models)
        return checkpointed(score_with_gbm(model, features, spark.read.parquet(table_path), [ID, LABEL, *features])), features

    def step1() -> tuple[str, str]:
        summary, status = ingest_feeds(spark, feeds_dir, typed)
        summary_path = os.path.join(work, "load_summary")
        summary.coalesce(1).write.mode("overwrite").json(summary_path)
        # the summary itself would read every typed table again
        ok = spark.read.schema(SUMMARY_SCHEMA).json(summary_path).where(F.col("status") == "OK").count()
        return ("PARTIAL" if status == "PARTIAL" else "OK"), f"{ok} feeds loaded"

    def step2() -> tuple[str, str]:
        source = typed if done(os.path.join(typed, "loan_master.parquet")) else feeds_dir
        table = build_model_dataset(Feeds(spark, source))
        table.write.mode("overwrite").parquet(table_path)
        written = spark.read.parquet(table_path)
        return "OK", f"{written.count()} rows, {len(written.columns)} cols"

    def step3() -> tuple[str, str]:
        if not done(table_path):
            raise Skipped("modelling table missing")
        metrics = train_pd_models(spark, spark.read.parquet(table_path), models, cv=cv)
        gbm = metrics.where(F.col("model") == "gbm").first()
        gate = "passed" if gbm["gate_passed"] else "failed"
        return "OK", f"GBM AUC={gbm['auc']:.4f}, Gini={gbm['gini']:.4f}, AUC gate {gate}"

    def step4() -> tuple[str, str]:
        if not done(os.path.join(models, "metrics")) or not done(table_path):
            raise Skipped("model or modelling table missing")
        if 5 in chosen:
            scored, _ = scored_loans()
        else:
            model, features = load_gbm(spark, models)
            scored = score_with_gbm(model, features, spark.read.parquet(table_path), [ID])
        score = pd_to_score(F.col("pd"))
        out = scored.select(ID, F.round("pd", 6).alias("pd"), score.alias("score")).withColumn(
            "band", band_strict(F.col("score"))
        ).select(ID, "pd", "score", "band", *band_attributes(F.col("band")))
        out.write.mode("overwrite").partitionBy("band").parquet(os.path.join(work, "scored"))
        return "OK", f"{spark.read.parquet(os.path.join(work, 'scored')).count()} records scored"

    def step5() -> tuple[str, str]:
        if not done(os.path.join(models, "metrics")) or not done(table_path):
            raise Skipped("model or modelling table missing")
        scored, features = scored_loans()
        month = run_month or dt.date.today()
        report, drift = monthly_report(scored, scored, features, month)
        label = month.strftime("%Y%m")
        report.coalesce(1).write.mode("overwrite").json(os.path.join(work, "monitoring", f"run={label}", "report"))
        spark.read.json(os.path.join(work, "monitoring", f"run={label}", "report")).coalesce(1).write.mode(
            "overwrite"
        ).json(os.path.join(work, "monitoring", "latest", "report"))
        drift.write.mode("overwrite").parquet(os.path.join(work, "monitoring", f"run={label}", "drift"))
        r = spark.read.json(os.path.join(work, "monitoring", f"run={label}", "report")).first()
        return "OK", f"score PSI={r['score_psi']}, action {r['action_required']}"

    bodies = {1: step1, 2: step2, 3: step3, 4: step4, 5: step5}
    log = []
    for step in chosen:
        start = time.time()
        try:
            status, detail = bodies[step]()
        except Skipped as exc:
            status, detail = "SKIPPED", str(exc)
        except Exception as exc:  # a failed step is logged and the run goes on, as a batch scheduler would
            status, detail = "FAILED", f"{type(exc).__name__}: {exc}".splitlines()[0][:500]
            traceback.print_exc()
        log.append((step, STEP_NAMES[step], status, round(time.time() - start, 3), detail))
    rows = spark.createDataFrame(log, LOG_SCHEMA)
    rows.coalesce(1).write.mode("append").parquet(os.path.join(work, "run_log"))
    return rows


def run_steps_with_resume_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Steps 1-2 in one invocation, then 3-5 resuming from their outputs; returns both logs."""
    work = run_folder(spark, "batch_steps")
    first = run_steps(spark, feeds_dir, work, "1-2")
    second = run_steps(spark, feeds_dir, work, "from 3")
    return first.unionByName(second).orderBy("step")
