"""Vector search against brute force, and the toxicity model on rows that it hasn't seen."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlake.llm import metric_tree, toxicity
from lendlake.llm.common import table


def test_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(metric_tree, "PAGE_ROWS", 300)
    monkeypatch.setattr(metric_tree, "LEAF", 16)
    draw = np.random.default_rng(3)
    rows = [(i, [float(x) for x in draw.normal(size=8) + i % 5]) for i in range(900)]
    rows += [(900 + i, [1.0] * 8) for i in range(200)] + [(2000, None), (2050, [1.0, None]), (2100, [float("nan")]), (2150, [float("inf")])]
    vectors = metric_tree.scaled(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = {(x.query_id, x["rank"]): (x.vec_id, x.score) for x in metric_tree.top_products(vectors, vectors.where("vec_id % 50 = 0")).collect()}
    ids = np.array([i for i, _ in rows[:1100]])
    values = np.floor(np.array([v for _, v in rows[:1100]], np.float32).astype(float) * 256).astype(int)
    for query in range(0, 1100, 50):
        scores = values @ values[query]
        order = [i for i in np.lexsort((ids, -scores)) if i != query][:5]
        assert [found[query, n + 1] for n in range(5)] == [(ids[i], scores[i]) for i in order]
    assert len(found) == 5 * 22
    assert metric_tree.top_products(vectors.limit(0), vectors).count() == 0


@pytest.mark.parametrize("scale", [1, 10**8])  # the larger products aren't exact as doubles
def test_queries_search_a_tree_together(monkeypatch, scale):
    monkeypatch.setattr(metric_tree, "LEAF", 16)
    draw, k = np.random.default_rng(5), 5
    vectors = np.concatenate([draw.integers(-9, 9, (400, 6)), np.full((60, 6), 7), np.zeros((40, 6), int)]) * scale + draw.integers(0, 2, (500, 6))
    ids = draw.permutation(500)
    ids[:20] = ids[20:40]  # ids that come twice
    tree, compared = metric_tree.Tree(ids, vectors), []
    compare = metric_tree.Best.compare
    monkeypatch.setattr(metric_tree.Best, "compare", lambda self, asked, rows: (compared.append(len(asked)), compare(self, asked, rows)))
    own, queries = np.arange(300), np.concatenate([vectors[:200], draw.integers(-9, 9, (100, 6)) * scale])
    found = sorted(zip(*(x.tolist() for x in tree.search(own, queries, k)), strict=True))
    expected = []
    for i, query in zip(own.tolist(), queries, strict=True):
        scores = vectors @ query
        expected += [(i, int(ids[n]), int(scores[n])) for n in [n for n in np.lexsort((ids, -scores)) if ids[n] != i][:k]]
    assert found == sorted(expected)
    assert sum(compared) > 3 * len(compared)  # many queries a multiplication


def test_few_vectors_give_few_products():
    tree = metric_tree.Tree(np.array([4, 2, 9]), np.array([[1, 0], [1, 0], [0, 3]]))
    found = tree.search(np.array([4, 7]), np.array([[1, 0], [0, 0]]), 5)
    assert sorted(zip(*(x.tolist() for x in found), strict=True)) == [(4, 2, 1), (4, 9, 0), (7, 2, 0), (7, 4, 0), (7, 9, 0)]


def test_vector_without_id_spoils_no_better_ones():
    tree = metric_tree.Tree(np.array([4, np.nan, 2]), np.array([[3, 0], [0, 1], [3, 0]]))  # a null id arrives as NaN
    found = tree.search(np.array([4, 7]), np.array([[1, 0], [1, 0]]), 1)
    assert sorted(zip(*(x.tolist() for x in found), strict=True)) == [(4, 2, 3), (7, 2, 3)]


def test_toxicity_of_unseen_texts(spark):
    draw = random.Random(4)
    syllables = ["th", "er", "on", "an", "re", "in", "ed", "nd", "ha", "at"]
    # Made-up insults mark the toxic texts.
    rows = []
    for i in range(900):
        words = ["".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(60)]
        toxic = i % 4 == 0
        if toxic:
            words[draw.randrange(60)] = draw.choice(["blorgface", "vexwit", "grubling"])
        rows.append((i, " ".join(words), int(toxic)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit(labelled.where("doc_id < 600"))
    unseen = toxicity.score(labelled.where("doc_id >= 600"), model).collect()
    right = sum((x.score >= toxicity.CUT) == bool(x.label) for x in unseen)
    assert right >= 0.97 * len(unseen)
    odd = toxicity.score(spark.createDataFrame([(1, None), (2, ""), (3, "12 34")], "doc_id long, text string"), model)
    assert all(0 <= x.score < 0.1 for x in odd.collect())


def test_toxicity_of_many_rare_insults():
    draw = random.Random(6)
    syllables = ["th", "er", "on", "an", "re", "in", "ed", "nd", "ha", "at"]
    # Made-up insults, each in about one of forty toxic texts.
    insults = ["".join(draw.choice("bcdfgjklmpqvwxz") + draw.choice("aeiou") for _ in range(4)) for _ in range(120)]
    rows = []
    for i in range(2400):
        words = ["".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(60)]
        if i % 4 == 0:
            words[:3] = draw.sample(insults, 3)
        rows.append((" ".join(words), int(i % 4 == 0)))
    toxic, ordinary, cut = toxicity.best_model(rows[:1200], rows[1200:1800])
    gains = toxicity.Gains(toxic, ordinary)
    right = sum((gains.distance(text) >= cut) == bool(label) for text, label in rows[1800:])
    assert right >= 0.97 * 600


def test_toxicity_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    rows = table(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = toxicity.score(rows.where(held_out), toxicity.fit(rows.where(~held_out))).collect()
    assert sum((x.score >= toxicity.CUT) == bool(x.label) for x in found) >= 0.93 * len(found)
