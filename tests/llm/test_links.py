"""Document links against brute force, on families of copies whose similarity lies around the limit."""

from __future__ import annotations

import random

from lendlake.llm import jaccard


def test_links_equal_brute_force_near_the_limit(spark):
    chance = random.Random(5)
    texts = []
    for family in range(12):
        base = [f"f{family}w{i}" for i in range(chance.randint(20, 160))]
        for _ in range(30):  # edits and cuts that leave some pairs just above the limit, others below
            words = [w if chance.random() > 0.02 else f"x{chance.random()}" for w in base]
            texts.append(" ".join(words[: len(words) - chance.randint(0, len(words) // 5)]))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if x == high else x for x in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in range(len(texts))}
    assert 12 < len(set(root)) < len(texts)


def test_texts_of_documents_without_id_link_too(spark):
    words = [f"w{i}" for i in range(100)]
    copied, near = " ".join(words), " ".join([*words, "more"])
    # Only a document without an id has the text between 11 and 12.
    left, between, right = (" ".join(f"v{i}" for i in range(a, a + 100)) for a in (0, 12, 24))
    rows = [(None, copied), (5, copied), (7, near), (11, left), (None, between), (12, right)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.component_id) for r in jaccard.similar_documents(docs).collect()}
    assert found == {(None, 5), (5, 5), (7, 5), (None, 11), (11, 11), (12, 11)}
