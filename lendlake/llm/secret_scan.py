"""Scan texts for secrets: known patterns, and strings that look random.

The patterns find assigned passwords and tokens, access keys and long hexadecimal runs.  Two
character Markov models find the rest: one learned from random strings, one from ordinary
identifiers.  A stretch of key characters is a secret if the first explains it far better than the
second, by the log-likelihood ratio over its character pairs, whatever path or name it hangs on.

Spans are counted in code points, end exclusive.  Null texts count as empty.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
SHORTEST = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
WORDS = re.compile(r"[A-Za-z0-9+/_=-]{4,}")

#: Characters that join a key to a path or name.
SEPARATORS = "/-_="

#: Documents whose identifiers train the ordinary model, at most.
SAMPLE_DOCUMENTS = 2000
#: Random strings that train the other one.
SAMPLE_STRINGS = 20_000
#: Log-likelihood ratio from which a string counts as random: in all, and for each character.
TOTAL, EACH = 15.0, 0.5

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]), False)


def random_strings(n: int = SAMPLE_STRINGS, seed: int = 5) -> list[str]:
    """Strings as key generators make them: base 64, letters with digits, capitals with digits, hexadecimal."""
    alphabets = (string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits, string.ascii_uppercase + string.digits, "0123456789abcdef")
    draw = random.Random(seed)
    return ["".join(draw.choices(alphabets[i % len(alphabets)], k=draw.randint(20, 60))) for i in range(n)]


def pair_model(samples: Iterable[str]) -> np.ndarray:
    """Log-probability of each ASCII character after each other one, with add-one smoothing."""
    counts = np.ones((128, 128))
    for text in samples:
        codes = np.frombuffer(text.encode("ascii"), np.uint8)
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def train(ordinary: Iterable[str], randoms: Iterable[str]) -> np.ndarray:
    """The log-likelihood ratio (random over ordinary) of each pair of characters."""
    return pair_model(randoms) - pair_model(ordinary)


def ordinary_identifiers(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> list[str]:
    """Words and identifiers of at most ``documents`` documents, without what the patterns find."""
    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi").limit(2 * documents)
    found = []
    for row in texts.toLocalIterator():
        text = row.text or ""
        for _, start, end in reversed(pattern_spans(text)):
            text = text[:start] + " " + text[end:]
        found += WORDS.findall(text)
    return found


def random_stretches(text: str, ratio: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of what looks random in a run of key characters: all of it, or its best-scoring stretches.

    A stretch grows while its score above ``EACH`` a character stays near its highest, is cut there,
    and takes in the rest of the parts between separators that it begins and ends in."""
    codes = np.frombuffer(text.encode("ascii"), np.uint8)
    scores = ratio[codes[:-1], codes[1:]]
    if scores.sum() >= max(TOTAL, EACH * len(text)):
        return [(0, len(text))]
    found, above = [], (scores - EACH).tolist()
    at = 0
    while at < len(above):
        start, total, top, end = at, 0.0, 0.0, at
        while at < len(above):
            total += above[at]
            at += 1
            if total > top:
                top, end = total, at
            elif total <= max(0.0, top - TOTAL):
                break
        if end == start:
            continue
        at = end
        if scores[start:end].sum() >= max(TOTAL, EACH * (end - start + 1)):
            first = max(text.rfind(x, 0, start + 1) for x in SEPARATORS) + 1
            last = min((i for x in SEPARATORS if (i := text.find(x, end)) >= 0), default=len(text))
            first = min(first, start)
            if found and first <= found[-1][1]:
                first = found.pop()[0]
            found.append((first, max(last, end + 1)))
            at = max(at, last)
    return [x for x in found if x[1] - x[0] >= SHORTEST]


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind's number, start, end) of every pattern match, by start, then kind."""
    spans = [(0, *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    spans += [(1, *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    spans += [(2, *m.span()) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda x: (x[1], x[0]))


def find_spans(text: str, ratio: np.ndarray) -> list[tuple[int, int, int]]:
    """Pattern spans, and random-looking strings before, between and behind them."""
    spans, more = pattern_spans(text), []
    for run in CANDIDATE.finditer(text):
        at = run.start()
        for start, end in [*((s, e) for _, s, e in spans if s < run.end() and run.start() < e), (run.end(), run.end())]:
            if start - at >= SHORTEST:
                more += [(3, at + s, at + e) for s, e in random_stretches(text[at:start], ratio)]
            at = max(at, end)
    return sorted([*spans, *more], key=lambda x: (x[1], x[0])) if more else spans


def scan(docs: DataFrame, ratio: np.ndarray, spans: str = "spans") -> DataFrame:
    """``docs`` with the column ``spans``: kind, start and end of each secret in its whole text."""
    kept = [f for f in docs.schema.fields if f.name != spans]
    schema = T.StructType([*kept, T.StructField(spans, SPANS, False)])
    model = docs.sparkSession.sparkContext.broadcast(ratio)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            texts = (x.as_py() or "" for x in batch.column("text"))
            found = [[{"kind": KINDS[k], "start": s, "end": e} for k, s, e in find_spans(x, model.value)] for x in texts]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(found, kind)], [*(f.name for f in kept), spans])

    return docs.mapInArrow(run, schema)


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with ``mark`` in place of every stretch that spans cover."""
    state = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def add(done: Column, span: Column) -> Column:
        new = span["start"] >= done["at"]
        before = F.when(new, F.concat(F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mark))).otherwise(F.lit(""))
        return F.struct(F.concat(done["text"], before).alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

    rest = lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, state, add, rest))
