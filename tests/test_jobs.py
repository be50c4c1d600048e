"""Jobs without a SQL statement, checked by laws, brute force and round trips over the test feeds."""

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlake.plans import current, dataset, reports, runner, validation
from lendlake.plans.modeling import (
    align_features,
    fit_gbt,
    load_feature_list,
    load_gbm,
    save_feature_list,
    score_with_gbm,
    train_pd_models,
)
from lendlake.sources.catalog import Feeds
from lendlake.sources.ingest import ingest_feeds
from lendlake.streaming.repayments import bounce_counts, run_bounce_monitor, with_rate
from lendlake.streaming.upserts import merge_feed_incrementally


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_approx_channel_report_within_bounds(spark, sf001):
    exact = {r["sourcing_channel"]: r for r in reports.bounce_rate_by_channel_job(spark, sf001).collect()}
    approx = {r["sourcing_channel"]: r for r in reports.approx_bounce_rate_by_channel_job(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert (a["total_bounces"], a["total_txns"], a["bounce_rate_pct"]) == (
            e["total_bounces"], e["total_txns"], e["bounce_rate_pct"])
        assert abs(a["loans_approx"] - e["loans"]) <= 0.05 * e["loans"]
        if e["loans"] < 100:
            assert a["loans_approx"] == e["loans"]


def test_approx_feature_quantiles_rank_error(spark, sf001):
    f = Feeds(spark, sf001)
    approx = {r["column_name"]: r for r in dataset.approx_feature_quantiles(f).collect()}
    values = np.sort([r[0] for r in current.current_loans(f.loan_master).select(
        F.col("sanction_amount").cast("double")).collect() if r[0] is not None])
    r = approx["sanction_amount"]
    n = len(values)
    assert r["n"] == n and r["q01"] <= r["q99"]
    for q, p in ((r["q01"], 0.01), (r["q99"], 0.99)):
        lo, hi = np.searchsorted(values, q, "left"), np.searchsorted(values, q, "right")
        assert lo - max(1, 0.001 * n) - 1 <= p * n <= hi + max(1, 0.001 * n)


def test_impute_winsorise_bureau_matches_pandas(spark, odd):
    from lendlake.plans import features

    out = dataset.impute_winsorise_bureau_job(spark, odd).toPandas().sort_values("customer_id").reset_index(drop=True)
    raw = features.bureau_features_job(spark, odd).toPandas().sort_values("customer_id").reset_index(drop=True)
    assert list(out.customer_id) == list(raw.customer_id)
    assert out.drop(columns=["customer_id"]).isna().sum().sum() == 0
    for c in out.columns.drop("customer_id"):
        x = raw[c].astype(float)
        x = x.fillna(x.median())
        if c in ("credit_utilisation_pct", "total_outstanding", "recent_enquiries_6m"):
            lo, hi = np.percentile(x, [1, 99])
            x = x.clip(lo, hi)
        assert np.allclose(out[c].values, x.values, rtol=1e-12, atol=1e-9), c


def test_income_histogram_counts_every_income(spark, odd):
    h = reports.income_histogram_job(spark, odd).collect()
    f = Feeds(spark, odd)
    n = current.current_customers(f.customer_master).where(F.col("annual_income").isNotNull()).count()
    assert len(h) == 30 and sum(r["customers"] for r in h) == n


def test_classification_report_agrees_with_confusion(spark, sf001):
    cm = {(r["actual"], r["predicted"]): r["loans"] for r in validation.confusion_matrix_job(spark, sf001).collect()}
    rep = {r["class_label"]: r for r in validation.classification_report_job(spark, sf001).collect()}
    n = sum(cm.values())
    assert rep["accuracy"]["support"] == n
    assert math.isclose(rep["accuracy"]["f1"], (cm[(0, 0)] + cm[(1, 1)]) / n)
    tp, fp = cm[(1, 1)], cm[(0, 1)]
    assert math.isclose(rep["1"]["precision"], tp / (tp + fp) if tp + fp else 0.0)


def test_top_drifting_follows_drift_order(spark, sf001):
    top = validation.top_drifting_features_job(spark, sf001).collect()
    drift = validation.drift_report_job(spark, sf001).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1)) and len(top) == min(10, len(drift))
    assert [r["feature"] for r in top] == [r["feature"] for r in drift][: len(top)]


def test_vintage_pivot_has_one_row_per_month_on_book(spark, sf001):
    curve = reports.vintage_curve_job(spark, sf001)
    pivot = reports.vintage_pivot_job(spark, sf001)
    assert pivot.count() == curve.select("mob").distinct().count()
    assert set(pivot.columns) - {"mob"} == {r[0] for r in curve.select("vintage").distinct().collect()}


def test_model_dataset_has_no_null_inputs(spark, odd):
    table = dataset.build_model_dataset_job(spark, odd)
    feats = dataset.feature_columns(table)
    assert len(feats) == 86
    nulls = table.select([F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in feats]).first()
    assert sum(nulls) == 0
    assert table.count() == table.select("loan_id").distinct().count()


def test_incremental_upsert_resumes_without_duplicates(spark, odd):
    out = tempfile.mkdtemp(prefix="upsert-")
    first = _rows(merge_feed_incrementally(spark, odd, "dpd_history", ["loan_id", "month_end_date"], out_dir=out))
    again = _rows(merge_feed_incrementally(spark, odd, "dpd_history", ["loan_id", "month_end_date"], out_dir=out))
    batch = _rows(current.current_dpd(Feeds(spark, odd).dpd_history))
    assert first == again == batch


def test_bounce_monitor_stream_equals_batch(spark, odd):
    out = tempfile.mkdtemp(prefix="bounce-")
    streamed = _rows(run_bounce_monitor(spark, odd, out_dir=out))
    batch = _rows(with_rate(bounce_counts(Feeds(spark, odd).repayment_transactions)))
    assert streamed == batch
    assert _rows(run_bounce_monitor(spark, odd, out_dir=out)) == batch


def test_csv_ingest_round_trip_and_missing_feeds(spark, sf001):
    src = tempfile.mkdtemp(prefix="csv-feeds-")
    f = Feeds(spark, sf001)
    for feed in ("settlement_cases", "write_off_data"):
        getattr(f, feed).coalesce(1).write.option("header", True).csv(os.path.join(src, f"{feed}.csv"))
    typed = tempfile.mkdtemp(prefix="typed-")
    summary, status = ingest_feeds(spark, src, typed, fmt="csv")
    rows = {r["table_name"]: r for r in summary.collect()}
    assert status == "PARTIAL"
    assert rows["settlement_cases"]["status"] == "OK" and rows["loan_master"]["status"] == "NOT_FOUND"
    for feed in ("settlement_cases", "write_off_data"):
        assert _rows(spark.read.parquet(os.path.join(typed, f"{feed}.parquet"))) == _rows(getattr(f, feed))
        assert rows[feed]["rows"] == getattr(f, feed).count()


def test_runner_makes_the_load_summary_once(spark, monkeypatch, tmp_path):
    made = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def status(feed):
        made.add(1)
        return "NOT_FOUND" if feed == "c" else "OK"

    summary = spark.createDataFrame([("a",), ("b",), ("c",)], "table_name string").withColumn("status", status("table_name"))
    monkeypatch.setattr(runner, "ingest_feeds", lambda *_: (summary, "PARTIAL"))
    log = runner.run_steps(spark, str(tmp_path), str(tmp_path), "only 1").first()
    assert (log.status, log.detail, made.value) == ("PARTIAL", "2 feeds loaded", 3)


@pytest.fixture(scope="module")
def trained(spark):
    """Both models trained on the smallest feeds, saved to a private folder."""
    feeds = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = tempfile.mkdtemp(prefix="models-")
    table = dataset.build_model_dataset(Feeds(spark, feeds))
    metrics = {r["model"]: r for r in train_pd_models(spark, table, folder, cv=False).collect()}
    return feeds, folder, table, metrics


def test_training_metrics_laws(trained):
    _, _, table, metrics = trained
    n = table.count()
    for m in ("gbm", "logistic"):
        r = metrics[m]
        assert r["train_rows"] + r["test_rows"] == n
        if r["auc"] is not None:
            assert 0 <= r["auc"] <= 1 and math.isclose(r["gini"], 2 * r["auc"] - 1)
            assert r["gate_passed"] == (r["auc"] >= 0.70)


def test_saved_model_reloads_and_scores_the_same(spark, trained):
    _, folder, table, _ = trained
    model, features = load_gbm(spark, folder)
    assert features == dataset.feature_columns(table)
    a = score_with_gbm(model, features, table, ["loan_id"]).collect()
    b = score_with_gbm(*load_gbm(spark.newSession(), folder), table, ["loan_id"]).collect()
    assert sorted(a) == sorted(b)
    assert all(0 <= r["pd"] <= 1 for r in a)


def test_absent_features_count_as_zero(spark, trained):
    _, folder, table, _ = trained
    model, features = load_gbm(spark, folder)
    partial = table.select("loan_id", *features[:5])
    zeros = align_features(partial, features)
    assert zeros.select([F.sum(F.col(c)).alias(c) for c in features[5:]]).first() == tuple([0.0] * (len(features) - 5))
    assert score_with_gbm(model, features, partial, ["loan_id"]).count() == table.count()


def test_feature_list_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="features-")
    names = ["b", "a", "c_z", "x1"]
    save_feature_list(spark, names, folder)
    assert load_feature_list(spark, folder) == names


def test_gbt_fit_is_deterministic(spark, trained):
    _, _, table, _ = trained
    features = dataset.feature_columns(table)
    aligned = align_features(table, features)
    a = score_with_gbm(fit_gbt(aligned, features), features, table, ["loan_id"]).collect()
    b = score_with_gbm(fit_gbt(aligned, features), features, table, ["loan_id"]).collect()
    assert sorted(a) == sorted(b)


def test_runner_scores_every_loan_once_for_the_report(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="steps-")
    spark.createDataFrame([(i, i % 2, float(i)) for i in range(40)], "loan_id long, target_default int, x double").write.parquet(os.path.join(work, "model_dataset"))
    spark.range(1).write.json(os.path.join(work, "models", "metrics"))
    scored = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def probability(x):
        scored.add(1)
        return x / 40

    monkeypatch.setattr(runner, "load_gbm", lambda *_: (None, ["x"]))
    monkeypatch.setattr(runner, "score_with_gbm", lambda model, features, df, keep: df.select(*keep, probability("x").alias("pd")))
    assert runner.run_steps(spark, work, work, "only 5").first()["status"] == "OK"
    assert scored.value == 40
    log = runner.run_steps(spark, work, work, "from 4").collect()
    assert [r["status"] for r in log] == ["OK", "OK"] and log[0]["detail"] == "40 records scored"
    assert scored.value == 80  # scoring and the report share one pass
    assert spark.read.parquet(os.path.join(work, "scored")).count() == 40


def test_runner_skips_steps_without_inputs(spark, odd):
    work = tempfile.mkdtemp(prefix="steps-")
    log = {r["step"]: r for r in runner.run_steps(spark, odd, work, "from 3").collect()}
    assert [log[s]["status"] for s in (3, 4, 5)] == ["SKIPPED", "SKIPPED", "SKIPPED"]
    assert runner.parse_steps("only 4") == [4] and runner.parse_steps("from 2") == [2, 3, 4, 5]
    assert runner.parse_steps(None) == [1, 2, 3, 4, 5]


def test_feature_view_stack_returns_the_report_jobs_rows(spark, sf001):
    from lendlake.plans import views

    found = views.feature_view_stack_job(spark, sf001).collect()
    assert {r["report"] for r in found} == set(views.REPORTS)
    for name in views.REPORTS:
        rows = getattr(reports, f"{name}_job")(spark, sf001).select(F.to_json(F.struct("*")).alias("row")).collect()
        assert sorted(r["row"] for r in rows) == sorted(r["row"] for r in found if r["report"] == name)
    assert spark.table("v_current_loans").count() == current.current_loans(Feeds(spark, sf001).loan_master).count()


def test_model_dependent_jobs_follow_their_laws(spark):
    from lendlake.plans import modeling, monitoring
    from lendlake.streaming.applications import run_application_scoring

    feeds = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    importance = modeling.feature_importance_job(spark, feeds).collect()
    total = sum(r["importance"] for r in importance)
    assert all(r["importance"] >= 0 for r in importance) and (math.isclose(total, 1.0) or total == 0)
    assert sorted(r["rank"] for r in importance) == list(range(1, len(importance) + 1))

    report = monitoring.monthly_monitoring_report_job(spark, feeds).first()
    assert report["score_psi"] == 0.0 and report["action_required"] == "NO_ACTION"
    assert report["baseline_rows"] == report["current_rows"] and len(report["top_drifting"]) <= 10

    counts = run_application_scoring(spark, feeds, out_dir=tempfile.mkdtemp(prefix="apps-")).collect()
    apps = Feeds(spark, feeds).application_form.where(F.col("application_date").isNotNull())
    assert sum(r["applications"] for r in counts) == apps.select("application_id").distinct().count()
    assert {r["band"] for r in counts} <= {"A1", "A2", "B1", "B2", "C", "D"}
