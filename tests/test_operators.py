"""Operators against brute-force computations on small frames built here (odd rows included)."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlake.functions.scoring import band_contiguous, band_strict, pd_to_score
from lendlake.operators import prep, stats
from lendlake.operators.dedup import latest_per_key, merge_deliveries
from lendlake.operators.ranking import exact_quantiles, running_totals


@pytest.fixture(scope="module")
def scored(spark):
    """Made-up scored rows: heavy ties, a single-row class, ids out of order."""
    rng = random.Random(7)
    rows = []
    for i in range(400):
        p = round(rng.choice([0.1, 0.2, 0.2, 0.5, 0.9]) + rng.random() * 0.01 * (i % 3), 4)
        rows.append((1000 - i, p, 1 if rng.random() < p else 0))
    rows.append((5000, 0.2, 1))
    return spark.createDataFrame(rows, "loan_id long, pd double, label int")


def test_running_totals_many_buckets_match_brute_force(spark, scored):
    pdf = scored.toPandas().sort_values(["pd", "loan_id"], ascending=[False, True]).reset_index(drop=True)
    out = running_totals(scored, [("pd", False), ("loan_id", True)], ["label"], buckets=7).toPandas()
    out = out.sort_values("position").reset_index(drop=True)
    assert list(out["position"]) == list(range(len(pdf)))
    assert list(out["loan_id"]) == list(pdf["loan_id"])
    assert list(out["cum_label"]) == list(pdf["label"].cumsum())


def test_exact_quantiles_match_linear_interpolation(spark, scored):
    probs = [0.0, 0.01, 0.1, 0.5, 0.99, 1.0]
    values = scored.select(F.lit("pd").alias("g"), F.col("pd").alias("v"))
    got = {r["prob"]: r["quantile"] for r in exact_quantiles(values, "g", "v", probs, buckets=7).collect()}
    arr = np.array([r["pd"] for r in scored.collect()])
    for p in probs:
        assert math.isclose(got[p], float(np.percentile(arr, p * 100, method="linear")), rel_tol=1e-12)


def test_roc_auc_and_ks_match_pairwise_count(spark, scored):
    pdf = scored.toPandas()
    bad, good = pdf[pdf.label == 1].pd.values, pdf[pdf.label == 0].pd.values
    pairs = sum((b > g) + 0.5 * (b == g) for b in bad for g in good)
    auc = stats.auc_from_roc(stats.roc_points(scored, "label", "pd", buckets=7)).first()
    assert math.isclose(auc["auc"], pairs / (len(bad) * len(good)), rel_tol=1e-12)
    assert math.isclose(auc["gini"], 2 * auc["auc"] - 1, rel_tol=1e-12)
    ks = stats.ks_from_roc(stats.roc_points(scored, "label", "pd")).first()
    best = max(((bad >= t).mean() - (good >= t).mean()) for t in set(pdf.pd))
    assert math.isclose(ks["ks"], max(best, 0.0), rel_tol=1e-12)
    assert 0 <= ks["ks"] <= 1


def test_lift_table_same_with_many_buckets(spark, scored):
    one = stats.lift_table(scored, "label", "pd", "loan_id").collect()
    many = stats.lift_table(scored, "label", "pd", "loan_id", buckets=7).collect()
    assert one == many
    assert sum(r["n"] for r in one) == scored.count()
    assert one[-1]["cum_bad_pct"] == 100.0


def test_psi_of_a_set_with_itself_is_zero_and_shift_is_positive(spark, scored):
    b = scored.select(F.lit("pd").alias("f"), F.col("pd").alias("v"))
    assert stats.psi_by_group(b, b, "f", "v").first()["psi"] == 0.0
    shifted = scored.select(F.lit("pd").alias("f"), (F.col("pd") * 0.5).alias("v"))
    assert stats.psi_by_group(b, shifted, "f", "v").first()["psi"] > 0.2


def test_psi_constant_feature_has_fewer_than_three_edges(spark):
    df = spark.createDataFrame([("x", 1.0)] * 20, "f string, v double")
    assert stats.psi_by_group(df, df, "f", "v").first()["psi"] == 0.0


def test_ks_two_sample_matches_brute_force(spark, scored):
    pdf = scored.toPandas()
    a, b = pdf[pdf.loan_id % 2 == 0].pd.values, pdf[pdf.loan_id % 2 == 1].pd.values
    grid = np.union1d(a, b)
    d = max(abs((a <= x).mean() - (b <= x).mean()) for x in grid)
    left = scored.where(F.col("loan_id") % 2 == 0).select(F.lit("pd").alias("f"), F.col("pd").alias("v"))
    right = scored.where(F.col("loan_id") % 2 == 1).select(F.lit("pd").alias("f"), F.col("pd").alias("v"))
    r = stats.ks_two_sample(left, right, "f", "v", buckets=7).first()
    assert math.isclose(r["ks_stat"], d, rel_tol=1e-12)
    t = d * math.sqrt(len(a) * len(b) / (len(a) + len(b)))
    series = 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * t * t) for k in range(1, 200))
    assert math.isclose(r["ks_pval"], min(1.0, max(0.0, series)), rel_tol=1e-9)


def test_kolmogorov_pvalue_is_continuous_across_the_switch(spark):
    df = spark.createDataFrame([(0.0,), (0.3,), (0.999999,), (1.0,), (2.0,)], "t double")
    p = [r[0] for r in df.select(stats.kolmogorov_pvalue(F.col("t"))).collect()]
    assert p[0] == 1.0
    assert math.isclose(p[2], p[3], rel_tol=1e-5)
    assert all(0 <= x <= 1 for x in p) and p == sorted(p, reverse=True)


def test_pd_to_score_laws(spark):
    pds = [0.0, 0.01, 0.5, 0.8, 0.99, 0.999999, 1.0, None]
    df = spark.createDataFrame([(p,) for p in pds], "pd double")
    s = [r[0] for r in df.select(pd_to_score(F.col("pd"))).collect()]
    assert s[2] == 900.0 and s[3] == 872.9 and s[4] == 780.3 and s[5] == 514.2
    assert s[-1] is None
    finite = s[:-1]
    assert all(200 <= x <= 900 for x in finite) and finite == sorted(finite, reverse=True)


def test_band_lookups(spark):
    scores = [900.0, 750.0, 749.5, 749.0, 700.0, 650.0, 599.9, 550.0, 549.9, 200.0, 150.0, None]
    df = spark.createDataFrame([(x,) for x in scores], "score double")
    strict = [r[0] for r in df.select(band_strict(F.col("score"))).collect()]
    contiguous = [r[0] for r in df.select(band_contiguous(F.col("score"))).collect()]
    assert strict == ["A1", "A1", "D", "A2", "A2", "B1", "D", "C", "D", "D", "D", "D"]
    assert contiguous == ["A1", "A1", "A2", "A2", "A2", "B1", "C", "C", "D", "D", "D", "D"]


def test_latest_per_key_keeps_newest_row_of_a_hot_key(spark):
    rows = [(1, d, f"v{d}") for d in range(300)] + [(2, 5, "a"), (2, 7, "b"), (3, None, "n")]
    df = spark.createDataFrame(rows, "k int, d int, v string").repartition(7)
    got = {r["k"]: r["v"] for r in latest_per_key(df, ["k"], [F.col("d").desc()]).collect()}
    assert got == {1: "v299", 2: "b", 3: "n"}


def test_merge_deliveries_is_idempotent_and_order_free(spark):
    a = spark.createDataFrame([(1, 1, "x"), (2, 1, "y")], "id int, load_date int, v string")
    b = spark.createDataFrame([(1, 2, "x2"), (3, 2, "z")], "id int, load_date int, v string")
    once = sorted(merge_deliveries(merge_deliveries(None, a, ["id"]), b, ["id"]).collect())
    twice = sorted(merge_deliveries(merge_deliveries(None, b, ["id"]), a, ["id"]).unionByName(b).collect())
    again = sorted(merge_deliveries(spark.createDataFrame(once, a.schema), b, ["id"]).collect())
    assert once == again
    assert sorted(set(twice)) == sorted(set(once))


def test_stratified_split_and_folds(spark):
    rows = [(i, 1 if i % 7 == 0 else 0) for i in range(1, 532)] + [(9999, 1)]
    df = spark.createDataFrame(rows, "loan_id long, target_default int")
    split = prep.stratified_split(df, "loan_id", "target_default", buckets=7).toPandas()
    for c, grp in split.groupby("target_default"):
        assert abs((grp.split == "test").sum() - 0.2 * len(grp)) <= 1
    again = prep.stratified_split(df.repartition(5).orderBy(F.rand(3)), "loan_id", "target_default").toPandas()
    assert dict(zip(split.loan_id, split.split)) == dict(zip(again.loan_id, again.split))
    folds = prep.stratified_folds(df, "loan_id", "target_default", 5).toPandas()
    assert len(folds) == len(rows) and folds.loan_id.is_unique
    for c, grp in folds.groupby("target_default"):
        sizes = grp.fold.value_counts()
        assert sizes.max() - sizes.min() <= 1


def test_impute_and_winsorise(spark):
    rows = [(i, float(i) if i % 4 else None, "a" if i % 3 else ("b" if i % 2 else None), i % 5) for i in range(1, 41)]
    df = spark.createDataFrame(rows, "id int, x double, s string, k int")
    out = prep.impute(df, exclude=["id"]).toPandas()
    xs = [float(i) for i in range(1, 41) if i % 4]
    assert out.x.isna().sum() == 0 and (out.x[[i for i in range(40) if (i + 1) % 4 == 0]] == np.median(xs)).all()
    assert out.s.isna().sum() == 0
    w = prep.winsorise(df, ["x"]).toPandas()
    lo, hi = np.percentile(xs, 1), np.percentile(xs, 99)
    assert w.x.dropna().between(lo, hi).all() and w.x.isna().sum() == 10


def test_impute_ranks_only_columns_that_need_a_median(spark, monkeypatch):
    ranked, quantiles = [], prep.column_quantiles
    monkeypatch.setattr(prep, "column_quantiles", lambda df, cols, *rest, **kwargs: ranked.extend(cols) or quantiles(df, cols, *rest, **kwargs))
    df = spark.createDataFrame([(1.5, None, 1), (2.0, 4.0, 2)], "full double, gap double, whole int")
    assert sorted(map(tuple, prep.impute(df).collect())) == [(1.5, 4.0, 1.0), (2.0, 4.0, 2.0)]
    assert ranked == ["gap", "whole"] and prep.impute(df.limit(0)).count() == 0


def test_class_weights_balance(spark):
    df = spark.createDataFrame([(i, 1 if i < 3 else 0) for i in range(10)], "id int, y int")
    w = {r["y"]: (r["rows"], r["weight"]) for r in prep.class_weights(df, "y").collect()}
    assert math.isclose(sum(n * wt for n, wt in w.values()), 10.0)
    assert math.isclose(w[1][1], 10 / 6)
