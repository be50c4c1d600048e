"""The scored portfolio and the validation record against plain Python over the same predictions."""

import math
import os

from lendlake.plans import dataset, modeling
from lendlake.sources.catalog import Feeds

LOWEST = {"A1": 750, "A2": 700, "B1": 650, "B2": 600, "C": 550}
HIGHEST = {"A1": 900, "A2": 749, "B1": 699, "B2": 649, "C": 599}


def test_every_labelled_loan_is_scored_and_banded(spark):
    feeds = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    scored = modeling.score_portfolio_job(spark, feeds).collect()
    table = dataset.build_model_dataset(Feeds(spark, feeds)).select("loan_id").collect()
    assert sorted(r.loan_id for r in scored) == sorted(r.loan_id for r in table)
    for r in scored:
        raw = 800 + 20 * math.log2(50 * (1 - r.pd) / r.pd)  # even odds of 50 give 800, twice the odds 20 more
        assert abs(r.score - min(900, max(200, raw))) < 0.11
        assert r.band == next((b for b in LOWEST if LOWEST[b] <= r.score <= HIGHEST[b]), "D")


def test_validation_record_equals_plain_counts(spark):
    feeds = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    record = modeling.validate_pd_model_job(spark, feeds).first()
    folder = modeling.model_folder(spark, feeds)
    model, features = modeling.load_gbm(spark, folder)
    table = dataset.build_model_dataset(Feeds(spark, feeds))
    split = spark.read.parquet(os.path.join(folder, "split")).where("split = 'test'").select("loan_id")
    rows = modeling.score_with_gbm(model, features, table.join(split, "loan_id"), ["loan_id", modeling.LABEL]).collect()
    bad, good = ([r.pd for r in rows if r[modeling.LABEL] == label] for label in (1, 0))
    assert (record.tp, record.fn) == (sum(p >= 0.5 for p in bad), sum(p < 0.5 for p in bad))
    assert (record.fp, record.tn) == (sum(p >= 0.5 for p in good), sum(p < 0.5 for p in good))
    won = sum((b > g) + (b == g) / 2 for b in bad for g in good)
    assert math.isclose(record.auc, won / (len(bad) * len(good)), abs_tol=1e-4) and math.isclose(record.gini, 2 * record.auc - 1, abs_tol=2e-4)
    gap = max(sum(b >= t for b in bad) / len(bad) - sum(g >= t for g in good) / len(good) for t in bad)
    assert math.isclose(record.ks, gap, abs_tol=1e-4)
    assert sum(x["n"] for x in record.lift) == len(rows) and sum(x["bads"] for x in record.lift) == len(bad)


def test_modelling_table_is_built_once_when_models_are_missing(spark, tmp_path, monkeypatch):
    built = []
    monkeypatch.setattr(modeling, "build_model_dataset", lambda feeds: built.append(feeds) or spark.range(3).withColumnRenamed("id", "loan_id"))
    monkeypatch.setattr(modeling, "model_folder", lambda *_: str(tmp_path / "models"))
    monkeypatch.setattr(modeling, "train_pd_models", lambda *_, **__: None)
    monkeypatch.setattr(modeling, "load_gbm", lambda *_: (None, []))
    monkeypatch.setattr(modeling, "score_with_gbm", lambda model, features, table, keep: table.selectExpr("loan_id", "0.1D AS pd"))
    assert modeling.score_portfolio(spark, str(tmp_path)).count() == 3 and len(built) == 1


def test_boosted_trees_are_fitted_on_no_more_parts_than_cores(spark, monkeypatch):
    class Parts:
        fit = staticmethod(lambda rows: rows.rdd.getNumPartitions())

    monkeypatch.setattr(modeling, "gbt_pipeline", lambda features: Parts)
    cores, rows = spark.sparkContext.defaultParallelism, spark.range(100).withColumnRenamed("id", "loan_id")
    assert modeling.fit_gbt(rows.repartition(3 * cores), []) == cores and modeling.fit_gbt(rows.coalesce(1), []) == 1
