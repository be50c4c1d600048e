"""Toxicity by compression distance.

Two zstandard dictionaries are trained on labelled rows, one from pieces of toxic texts and one
from pieces of ordinary ones.  Windows are pieces of words of at most five letters.  A window
that the toxic dictionary compresses better than the ordinary one speaks for toxicity; the
largest such gain of a text is its distance, and a threshold calibrated on labelled rows that the
dictionaries have not seen turns it into a score.

zstandard finds no repetition under four bytes, so a window is written as a four-byte code for
each three letters: one shared trigram is already a match.  A word's gain never changes, so each
task computes it once per distinct word.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD = re.compile(r"[^\W\d_]+")
PIECE = 5
#: Labelled rows that a model is fitted on, at most, for each of the two labels.
SAMPLE_TOXIC, SAMPLE_ORDINARY = 2000, 4000
#: A piece is toxic if its share of toxic rows is this many times the ordinary share, and if chance
#: explains that badly enough: by one of these limits (in nats), whichever separates unseen rows best.
TOXIC_TIMES, EVIDENCE = 8, (27.0, 18.0, 12.0, 8.0, 5.0, 3.0, 0.0)
LEVEL = 19
CACHED_WORDS = 400_000
#: Score at the calibrated threshold.
CUT = 0.7


def pieces(word: str) -> list[str]:
    """A word cut after every fifth letter; the first piece is marked by a blank before it."""
    return [" " + word[:PIECE], *(word[i : i + PIECE] for i in range(PIECE, len(word), PIECE))]


def coded(piece: str) -> bytes:
    return b"".join(zlib.crc32(piece[i : i + 3].encode()).to_bytes(4, "little") for i in range(max(1, len(piece) - 2)))


def words(text: str | None) -> set[str]:
    return set(WORD.findall(text.lower())) if text else set()


class Gains(dict):
    """Word -> most bytes that the toxic dictionary saves over the ordinary one on a piece of it."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        import zstandard

        self.compress = []
        for content in (toxic, ordinary):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            self.compress.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False).compress)
        self.of_piece: dict[str, int] = {}

    def __missing__(self, word: str) -> int:
        best = -99
        for piece in pieces(word):
            if piece not in self.of_piece:
                code = coded(piece)
                self.of_piece[piece] = len(self.compress[1](code)) - len(self.compress[0](code))
            best = max(best, self.of_piece[piece])
        self[word] = best
        return best

    def distance(self, text: str | None) -> int:
        """The largest gain in the whole text; -99 without a letter."""
        return max(map(self.__getitem__, words(text)), default=-99)


def evidence(toxic: int, ordinary: int, share: float) -> float:
    """Nats against chance for a piece in so many toxic and ordinary rows, if ``share`` of all rows is toxic.

    This is Chernoff's bound on the binomial tail, so a rare piece counts as soon as its rows agree."""
    n = toxic + ordinary
    return sum(k * math.log(k / (n * q)) for k, q in ((toxic, share), (ordinary, 1 - share)) if k)


def dictionaries(rows: Sequence[tuple[str | None, int]]) -> Iterator[tuple[bytes, bytes]]:
    """Contents of the toxic and the ordinary dictionary for each limit of ``EVIDENCE``; frequent
    pieces last, where zstandard looks first."""
    found, n = (Counter(), Counter()), [0, 0]
    for text, label in rows:
        found[label].update({piece for word in words(text) for piece in pieces(word)})
        n[label] += 1
    ordinary, toxic = found
    share = n[1] / max(1, sum(n))
    sure = {p: evidence(k, ordinary[p], share) for p, k in toxic.items() if k * n[0] > TOXIC_TIMES * ordinary[p] * n[1]} if all(n) else {}
    ranked = lambda counts, keep: b"".join(coded(p) for p, _ in sorted(((p, k) for p, k in counts.items() if keep(p, k)), key=lambda x: (x[1], x[0])))
    for limit in EVIDENCE:
        chosen = {p for p, x in sure.items() if x >= limit}
        yield ranked(toxic, lambda p, _: p in chosen) or b"\0" * 8, ranked(ordinary, lambda p, k: k > 1 and p not in chosen) or b"\1" * 8


def threshold(distances: Sequence[tuple[int, int]]) -> tuple[float, float]:
    """The distance that separates (distance, label) best, both labels weighing the same, and how well."""
    n = Counter(label for _, label in distances)
    if len(n) < 2:
        return 6.0, 0.0
    gain = lambda cut: sum((1 if label else -1) / n[label] for d, label in distances if d >= cut)
    cuts = sorted({d for d, _ in distances})
    gains = list(map(gain, cuts))
    good = [i for i, x in enumerate(gains) if x >= max(gains) - 1e-12]
    low = cuts[good[0] - 1] if good[0] else cuts[0] - 1
    return (low + cuts[good[-1]]) / 2, max(gains)


def best_model(seen: Sequence[tuple[str | None, int]], unseen: Sequence[tuple[str | None, int]]) -> tuple[bytes, bytes, float]:
    """The dictionaries of ``seen`` rows that separate ``unseen`` ones best, and their threshold."""
    best, most = None, -1.0
    for contents in dictionaries(seen):
        gains = Gains(*contents)
        cut, quality = threshold([(gains.distance(text), label) for text, label in unseen])
        if quality > most:
            best, most = (*contents, cut), quality
    return best


def sampled(docs: DataFrame, labels: DataFrame, toxic: int = SAMPLE_TOXIC, ordinary: int = SAMPLE_ORDINARY) -> DataFrame:
    """At most ``toxic`` and ``ordinary`` documents with their label, chosen from ``labels`` (doc_id, label) before any text is read."""
    order = F.xxhash64("doc_id")
    one, other = (labels.where(F.col("label") == label).orderBy(order, "doc_id").limit(most) for label, most in ((1, toxic), (0, ordinary)))
    return docs.select("doc_id", "text").join(F.broadcast(one.union(other).select("doc_id", "label")), "doc_id")


def fit(labelled: DataFrame, toxic: int = SAMPLE_TOXIC, ordinary: int = SAMPLE_ORDINARY) -> tuple[bytes, bytes, float]:
    """Dictionaries and threshold from at most ``toxic`` and ``ordinary`` rows of doc_id, text, label.

    Every third row is kept from the dictionaries and calibrates the threshold."""
    order = F.xxhash64("doc_id")
    rows = [
        (row.text, label)
        for label, most in ((1, toxic), (0, ordinary))
        for row in labelled.where(F.col("label") == label).orderBy(order, "doc_id").limit(most).select("text").collect()
    ]
    seen, unseen = [x for i, x in enumerate(rows) if i % 3], rows[::3]
    return best_model(seen, unseen)


def score(docs: DataFrame, model: tuple[bytes, bytes, float]) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1, ``CUT`` at the threshold; texts without letters get about 0."""
    kept = [f for f in docs.schema.fields if f.name != "score"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, ordinary, cut = shared.value
        gains, lift = Gains(toxic, ordinary), math.log(CUT / (1 - CUT))
        for batch in batches:
            scores = [1 / (1 + math.exp(cut - lift - gains.distance(x.as_py()))) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(scores, pa.float64())], [*(f.name for f in kept), "score"])
            if len(gains) > CACHED_WORDS:
                gains.clear()

    return docs.mapInArrow(run, T.StructType([*kept, T.StructField("score", T.DoubleType(), False)]))
