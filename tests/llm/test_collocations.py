"""Phrase mining against counting every phrase in plain Python.  All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from lendlake.llm import collocations as c


def expected(rows, least, top, covered):
    counts, words = {}, Counter()
    for _, lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            counts.setdefault(lang, Counter()).update(tuple(found[i : i + n]) for n in range(1, 5) for i in range(len(found) - n + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in frequent.items():
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            inside = lambda q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
            if not any(inside(q) and 100 * b >= covered * a for q, b in frequent.items()):
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, words[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def mined(spark, rows, **options):
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    return sorted(map(tuple, c.collocations(df, **options).collect()))


def test_equals_counting_everything(spark, monkeypatch):
    dice = random.Random(5)
    vocabulary = ["a", "B", "b", "new", "York", "é", "𝄞x", "supercalifragilistic", "\x00", "\xa0", "it's", "a" * 40]
    gaps = [" "] * 12 + ["  ", "\t ", ". ", ",", "\n", "\r\n", " ! ", "\x0b"]
    text = lambda n: "".join(dice.choice(vocabulary[: dice.choice((3, 5, 12))]) + dice.choice(gaps) for _ in range(n))
    rows = [(i % 50, dice.choice(["en", "de", "", None, "und"]), text(dice.choice((0, 1, 3, 40)))) for i in range(150)]
    rows += [(None, None, None), (1, "en", text(3000)), *rows[:20]]
    monkeypatch.setattr(c, "WINDOW_WORDS", 37)
    for least, top, covered in ((3, 2000, 80), (8, 5, 50)):
        want = expected(rows, least, top, covered)
        assert mined(spark, rows, least=least, top=top, covered=covered) == want and len(want) >= 20


def test_chunks_and_windows_do_not_matter(spark):
    rows = [(i, "en", "one two three four, " * (i % 7)) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    whole, small = ({tuple(r) for r in c.phrase_counts(df, 30, size).collect()} for size in (1 << 20, 200))
    assert whole == small and ("en", "one two three four", sum(i % 7 for i in range(60))) in whole and len(whole) == 11
    assert c.phrase_counts(df, 400, 200).count() == 1


def test_colliding_fingerprints_are_told_apart():
    texts = ["ab cd abcdefghij abcdefghik ab ab"]
    text, start, end, _ = c.words_of(texts)
    assert c.counted(text, start, end, np.zeros(len(start), np.uint64)) == Counter(texts[0].split())


def test_empty_table_and_texts(spark):
    assert mined(spark, []) == [] == mined(spark, [(1, None, None), (2, "en", " . ")])


@pytest.mark.parametrize("word", ["x", "y" * 3_000_000])
def test_very_long_texts_count_whole(spark, word):
    rows = [(1, "en", f"{word} b " * 2 + "c d " * 400_000 + f"{word} b")]
    found = {r.phrase[:1] + r.phrase[-2:]: r.a for r in c.phrase_counts(spark.createDataFrame(rows, "doc_id long, lang string, text string"), 3).collect()}
    assert found[word[:1] + " b"] == 3 and found["c d"] == 400_000
