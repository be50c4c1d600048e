"""Phrases whose words stand together more often than apart, counted over a whole corpus.

Most word sequences of a corpus occur a few times only, so their texts are never moved.  The corpus is dealt
into chunks that fit a task.  In each chunk, prefix sums of a polynomial over its bytes give the Rabin-Karp
fingerprint of every sequence of one to four words.  A shuffle adds up the fingerprints with the chunks that they occur in, and
each chunk gets back those that are frequent in all.  It finds them again, compares the texts behind equal fingerprints byte by
byte, and hands on texts and counts of frequent phrases only.  So results are exact, whatever fingerprints collide.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.session import checkpointed

LONGEST = 4
#: Text in a chunk, and text whose fingerprints one task adds up.
CHUNK_BYTES, PART_BYTES = 4 << 20, 32 << 20
WINDOW_WORDS = 60_000
#: Bits of a fingerprint that are shuffled; those above them number its part.  There are more parts the more
#: text there is, so that one in some hundred possible keys of a part is taken at most, at every size.
KEY_BITS = 32
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

WORD_BYTE, BLANK, BREAK = 0, 1, 2
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = BLANK
KIND[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
#: Every byte in lower case, and one blank for all that stands between words.
PLAIN = np.where(KIND == WORD_BYTE, np.arange(256), ord(" ")).astype(np.uint8)
PLAIN[ord("A") : ord("Z") + 1] += 32


def words_of(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words with one blank behind each as bytes, where each word starts and ends, and the piece of text that it stands in."""
    data = np.frombuffer(("\n".join(texts) + "\n").encode(), np.uint8)
    kind = KIND[data]
    inside = kind == WORD_BYTE
    edge = np.diff(inside.view(np.int8), prepend=np.int8(0))
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    piece = np.searchsorted(np.flatnonzero(kind == BREAK), start)
    inside[end] = True
    length = end - start
    start = np.cumsum(length + 1) - length - 1
    return PLAIN[data[inside]], start, start + length, piece


@lru_cache(2)
def powers(base: int, size: int) -> np.ndarray:
    found = np.full(size, base, np.uint64)
    found[0] = 1
    return np.cumprod(found, dtype=np.uint64)


def sequences(texts: Sequence[str], seed: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Every sequence of up to ``LONGEST`` words within a piece: number of words, bytes, starts, ends and fingerprints, in windows of words."""
    text, start, end, piece = words_of(texts)
    for a in range(0, len(start), WINDOW_WORDS):
        b = min(a + WINDOW_WORDS, len(start))
        last = min(b + LONGEST - 1, len(start))
        part = text[start[a] : end[last - 1]]
        size = 1 << len(part).bit_length()
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * powers(BASE, size)[: len(part)], out=sums[1:])
        first, stop, within = start[a:last] - start[a], end[a:last] - start[a], piece[a:last]
        for n in range(1, LONGEST + 1):
            m = min(b - a, len(first) - n + 1)
            if m > 0:
                whole = np.flatnonzero(within[:m] == within[n - 1 : n - 1 + m])
                s, e = first[whole], stop[whole + n - 1]
                h = (sums[e] - sums[s]) * powers(INVERSE, size)[s] ^ np.uint64(seed)
                h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
                yield n, part, s, e, h ^ h >> np.uint64(32)


def by_language(chunk: pa.Table) -> Iterator[tuple[str, int, list[str]]]:
    """Language, a seed that keeps its fingerprints apart, and its texts."""
    texts: dict[str, list[str]] = {}
    for lang, text in zip(chunk["lang"].to_pylist(), chunk["text"].to_pylist()):
        texts.setdefault(lang, []).append(text)
    for lang, found in texts.items():
        yield lang, zlib.crc32(lang.encode()) * 0x100000001, found


def contains(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` are among the sorted ``known`` ones."""
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys if len(known) else np.zeros(len(keys), bool)


def same_text(text: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether ``length`` bytes at ``a`` equal those at ``b``, eight bytes at a time."""
    lanes = np.ndarray(len(text), "<u8", np.concatenate([text, np.zeros(8, np.uint8)]), strides=(1,))
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    same, left, at = np.ones(len(a), bool), np.flatnonzero(length > 0), 0
    while len(left):
        differs = (lanes[a[left] + at] ^ lanes[b[left] + at]) & masks[np.minimum(length[left] - at, 8)] != 0
        same[left[differs]] = False
        at += 8
        left = left[~differs & (length[left] > at)]
    return same


def counted(text: np.ndarray, start: np.ndarray, end: np.ndarray, h: np.ndarray) -> Counter[str]:
    """How often each text between ``start`` and ``end`` occurs.  Fingerprints ``h`` save work; texts decide."""
    _, index, group, n = np.unique(h, return_index=True, return_inverse=True, return_counts=True)
    length, model = end - start, index[group]
    same = (length == length[model]) & same_text(text, start, start[model], np.minimum(length, length[model]))
    if not same.all():
        n = np.bincount(group[same], minlength=len(index))
    spell = lambda i: text[start[i] : end[i]].tobytes().decode()
    found: Counter[str] = Counter()
    for i, k in zip(index.tolist(), n.tolist()):
        found[spell(i)] += k
    found.update(spell(i) for i in np.flatnonzero(~same).tolist())
    return found


def phrase_counts(docs: DataFrame, least: int, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``lang``, ``phrase`` and its count ``a`` for every sequence of up to ``LONGEST`` words that occurs ``least`` times in a language.

    The empty phrase counts all words.  ``docs`` holds doc_id, lang and text."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"), F.col("doc_id").alias("id"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    part_bits = min(24, max(6, math.ceil(math.log2(size / PART_BYTES + 1))))
    cut = np.uint64(64 - KEY_BITS - part_bits)
    low, count_type = np.uint64((1 << KEY_BITS) - 1), np.min_scalar_type(least)
    chunk = F.pmod(F.xxhash64("id", "text"), F.lit(size // chunk_bytes + 1)).alias("chunk")
    chunks = texts.select("lang", "text", chunk).groupBy("chunk")

    def fingerprints(key: tuple, table: pa.Table) -> pa.Table:
        """Fingerprints of a chunk and their counts, one row per part."""
        found = [h >> cut for _, seed, texts in by_language(table) for *_, h in sequences(texts, seed)]
        keys = np.concatenate([np.zeros(0, np.uint64), *found])
        del found
        keys.sort()
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        n = np.minimum(np.diff(first, append=len(keys)), least).astype(count_type)
        keys = keys[first]
        ends = np.searchsorted(keys, np.arange(1, 1 << part_bits, dtype=np.uint64) << np.uint64(KEY_BITS))
        rows = [(i, (k & low).astype("<u4").tobytes(), c.tobytes()) for i, (k, c) in enumerate(zip(np.split(keys, ends), np.split(n, ends))) if len(k)]
        part, k, c = zip(*rows) if rows else ((), (), ())
        return pa.table({"part": pa.array(part, pa.int32()), "chunk": pa.array([key[0].as_py()] * len(part), pa.int64()), "keys": pa.array(k, pa.binary()), "counts": pa.array(c, pa.binary())})

    def frequent(table: pa.Table) -> pa.Table:
        """For each chunk, its fingerprints of this part that are frequent in all chunks together."""
        keys = [np.frombuffer(x.as_py(), "<u4") for x in table["keys"]]
        n = np.concatenate([np.frombuffer(x.as_py(), count_type) for x in table["counts"]]).astype(np.uint64)
        both = np.concatenate(keys).astype(np.uint64) << np.uint64(KEY_BITS) | n  # one sort for keys and their counts
        both.sort()
        keys_of = (both >> np.uint64(KEY_BITS)).astype(np.uint32)
        first = np.flatnonzero(np.diff(keys_of, prepend=~keys_of[:1]))
        known = keys_of[first][np.add.reduceat(both & low, first) >= least]
        return pa.table({"chunk": table["chunk"], "part": table["part"], "keys": pa.array([k[contains(known, k)].tobytes() for k in keys], pa.binary())})

    def phrases(table: pa.Table, wanted: pa.Table) -> pa.Table:
        """Texts and counts of a chunk's phrases whose fingerprints are frequent."""
        known = [np.uint64(p << KEY_BITS) | np.frombuffer(k, "<u4") for p, k in zip(wanted["part"].to_pylist(), wanted["keys"].to_pylist())]
        known = np.sort(np.concatenate(known or [np.zeros(0, np.uint64)]))
        found: dict[str, Counter[str]] = {}
        for lang, seed, texts in by_language(table):
            counts = found.setdefault(lang, Counter())
            for n, text, start, end, h in sequences(texts, seed):
                counts[""] += len(h) if n == 1 else 0
                hit = contains(known, h >> cut)
                counts.update(counted(text, start[hit], end[hit], h[hit]))
        rows = [(lang, phrase, n) for lang, counts in found.items() for phrase, n in counts.items()]
        lang, phrase, n = zip(*rows) if rows else ((), (), ())
        return pa.table({"lang": pa.array(lang, pa.string()), "phrase": pa.array(phrase, pa.string()), "a": pa.array(n, pa.int64())})

    sums = chunks.applyInArrow(fingerprints, "part int, chunk bigint, keys binary, counts binary")
    back = sums.groupBy("part").applyInArrow(frequent, "chunk bigint, part int, keys binary")
    counts = chunks.cogroup(back.groupBy("chunk")).applyInArrow(phrases, "lang string, phrase string, a bigint")
    return counts.groupBy("lang", "phrase").agg(F.sum("a").alias("a")).where((F.col("a") >= least) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80) -> DataFrame:
    """The ``top`` phrases of two or more words of each language by how well their parts stick together.

    A phrase of count ``a`` scores two million times a / (l + r), where l and r count its two parts at the weakest cut.
    It is left out if a longer frequent phrase around it occurs ``covered`` percent as often or more.  Texts are split into pieces at
    punctuation and line breaks, and A-Z are lower-cased.  Null texts are empty, a null language is ``und``; every row counts, repeated ones too."""
    counts = checkpointed(phrase_counts(docs, least))
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    text = lambda x: F.array_join(x, " ")
    words = F.col("words")
    found = counts.withColumn("words", F.split("phrase", " ")).where((F.size("words") > 1) & (F.col("a") >= least))
    cuts = found.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", text(F.slice(words, F.lit(1), F.col("k"))).alias("left"), text(F.slice(words, F.col("k") + 1, F.size(words))).alias("right"))
    count_of = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(name))
    cuts = cuts.join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"])
    cuts = cuts.withColumns({"up": exact("a") * 2_000_000, "down": exact("l") + exact("r")}).withColumn("score", F.expr("up div down"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    def parts(words: Column) -> Column:
        """Every shorter phrase of two words or more inside a longer one."""
        runs = [F.when(F.size(words) >= at + n, text(F.slice(words, at + 1, n))) for n in range(2, LONGEST) for at in range(LONGEST - n + 1)]
        whole = text(words)
        return F.filter(F.array_distinct(F.array(*runs)), lambda x: x.isNotNull() & (x != whole))

    longer = found.select("lang", "a", F.explode(parts(words)).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * covered))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase"))
    best = kept.withColumn("rank", place.cast("long")).where(F.col("rank") <= top)
    return best.join(counts.where("phrase = ''").select("lang", F.col("a").alias("n")), "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
