"""Removal of byte strings that repeat anywhere in the corpus, by a suffix sort.

Every window of ``LENGTH`` bytes is the start of a suffix; a window repeats if another suffix
begins with the same bytes.  To keep the sort small, each window is filed under the least hash of
its ``SEED_BYTES``-byte substrings.  Equal windows have equal least hashes, so

* a run of windows whose hash no other run has is unique and leaves the job,
* runs with equal texts repeat as a whole, and
* the other runs meet by hash, and their suffixes are sorted deep-shallow: multikey quicksort
  over eight bytes at a time to a shallow depth, then a blind trie for each group that still ties.

Hashes only decide what meets; equality is decided on bytes (and for whole runs on 64-bit hashes
of runs that already share a seed).  Null texts count as empty, texts shorter than a window never
repeat, and matches never cross documents.  Every row is a document of its own, also where ids are
null or repeat: rows are told by id and text, and rows equal in both are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .common import shuffle_partitions

LENGTH = 200
SEED_BYTES = 100
#: Windows in one run, at most.
SPREAD = LENGTH - SEED_BYTES + 1
#: Bytes that the quicksort compares before the tries take over.
SHALLOW = 24
#: Columns that tell documents apart.
KEY = ["id", "mark"]
#: Long texts are hashed in parts of so many windows.
PART = 1 << 20

BASE = 0x9E3779B97F4A7C15
_draw = np.random.default_rng(7)
CODES = _draw.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Powers:
    """Powers of the hash's base and of its inverse, as far as needed."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def grow(self, n: int) -> None:
        if len(self.up) < n:
            n = max(n, 1 << 16)
            self.up, self.down = (np.concatenate([[np.uint64(1)], np.full(n, b % 2**64, np.uint64)]) for b in (BASE, pow(BASE, -1, 2**64)))
            np.multiply.accumulate(self.up, out=self.up)
            np.multiply.accumulate(self.down, out=self.down)


def spread(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def runs(data: bytes, powers: Powers) -> tuple[np.ndarray, ...]:
    """Runs of windows with one least hash: the hash, a hash of the run's text, first window,
    number of windows, and whether its seed stands more than once in the text."""
    found = []
    for begin in range(0, max(0, len(data) - LENGTH + 1), PART):
        text = np.frombuffer(data, np.uint8, min(PART + LENGTH - 1, len(data) - begin), begin)
        n = len(text)
        powers.grow(n + 1)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(CODES[text] * powers.down[:n], out=total[1:])
        seeds = spread((total[SEED_BYTES:] - total[:-SEED_BYTES]) * powers.up[: n - SEED_BYTES + 1])
        least, width = seeds, 1
        while 2 * width <= SPREAD:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if width < SPREAD:
            least = np.minimum(least[: width - SPREAD], least[SPREAD - width :])
        start = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        ends = np.append(start[1:], len(least))
        parts = -(-(ends - start) // SPREAD)
        if parts.max() > 1:  # a text with a period shorter than a window
            shift = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            start = np.repeat(start, parts) + SPREAD * shift
            ends = np.append(start[1:], len(least))
        seed, length = least[start], ends - start
        whole = spread((total[ends + LENGTH - 1] - total[start]) * powers.up[start] + length.astype(np.uint64))
        values, times = np.unique(seeds[np.isin(seeds, seed)], return_counts=True)
        found.append((seed, whole, start + begin, length, times[np.searchsorted(values, seed)] > 1))
    return tuple(map(np.concatenate, zip(*found, strict=True))) if found else tuple(np.array([], t) for t in (np.uint64, np.uint64, np.int64, np.int64, bool))


def told_apart(docs: DataFrame) -> DataFrame:
    """doc_id and text with ``id`` and ``mark``, never null, which differ for rows that differ."""
    mark = F.xxhash64(F.col("doc_id").isNull(), "text")
    return docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), mark.alias("mark"))


def all_runs(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                made = [runs((x.as_py() or "").encode(), powers) for x in part.column("text")]
                seed, whole, start, length, again = map(np.concatenate, zip(*made, strict=True))
                row = pa.array(np.repeat(np.arange(len(made)), [len(x[0]) for x in made]))
                ids = [part.column(x).take(row) for x in KEY]
                columns = [pa.array(seed.view(np.int64)), pa.array(whole.view(np.int64)), *ids, pa.array(start.astype(np.int32)), pa.array(length.astype(np.int32)), pa.array(again)]
                yield pa.RecordBatch.from_arrays(columns, ["seed", "whole", *KEY, "start", "length", "again"])

    return docs.select(*KEY, "text").mapInArrow(run, "seed long, whole long, id long, mark long, start int, length int, again boolean")


def blind_trie(data: bytes, starts: list[int]) -> list[list[int]]:
    """The suffixes' numbers, those with equal windows together, from a trie that branches only
    where windows differ.  A search looks at branching bytes alone; one comparison with the leaf
    it ends in then tells where the new window differs."""
    root: list = [LENGTH, [0]]  # a leaf: depth LENGTH and its suffixes; else depth and a dict by byte
    for number in range(1, len(starts)):
        at, node = starts[number], root
        while node[0] < LENGTH:
            node = node[1].get(data[at + node[0]]) or next(iter(node[1].values()))
        other = starts[node[1][0]]
        a, b = data[at : at + LENGTH], data[other : other + LENGTH]
        if a == b:
            node[1].append(number)
            continue
        depth = LENGTH - ((int.from_bytes(a) ^ int.from_bytes(b)).bit_length() + 7) // 8
        node, leaf = root, [LENGTH, [number]]
        while node[0] < depth:
            node = node[1][a[node[0]]]
        if node[0] == depth:
            node[1][a[depth]] = leaf
        else:
            node[:] = [depth, {a[depth]: leaf, b[depth]: list(node)}]
    leaves, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if node[0] == LENGTH:
            leaves.append(node[1])
        else:
            waiting += [node[1][byte] for byte in sorted(node[1], reverse=True)]
    return leaves


def repeated(data: bytes, starts: np.ndarray) -> np.ndarray:
    """Whether each suffix begins with the same window as another one."""
    padded = np.frombuffer(data + bytes(8), np.uint8)
    words = np.ndarray(len(data), ">u8", padded, strides=(1,))  # the eight bytes from every position
    order, tied = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(0, SHALLOW, 8):
        key = words[starts[order] + depth].astype(np.uint64)
        sort = np.lexsort((key, tied))
        order, key, tied = order[sort], key[sort], tied[sort]
        tied = np.cumsum(np.concatenate([[0], (key[1:] != key[:-1]) | (tied[1:] != tied[:-1])]))
        several = np.bincount(tied)[tied] > 1
        order, tied = order[several], tied[several]
        if not len(order):
            break
    out = np.zeros(len(starts), bool)
    begins = np.flatnonzero(np.concatenate([[True], tied[1:] != tied[:-1]])) if len(order) else np.array([], int)
    sizes = np.diff(np.append(begins, len(order)))
    two = begins[sizes == 2]  # a trie of two leaves is one comparison
    for i in range(0, len(two), 20_000):
        a, b = order[two[i : i + 20_000]], order[two[i : i + 20_000] + 1]
        span = np.arange(LENGTH)
        same = (padded[starts[a][:, None] + span] == padded[starts[b][:, None] + span]).all(axis=1)
        out[a[same]] = out[b[same]] = True
    for begin, size in zip(begins[sizes > 2], sizes[sizes > 2], strict=True):
        group = order[begin : begin + size]
        for leaf in blind_trie(data, starts[group].tolist()):
            if len(leaf) > 1:
                out[group[leaf]] = True
    return out


def sort_runs(rows: pa.Table) -> pa.Table:
    """Per run that stands once: its document and the bytes from its first to its last repeated window.

    Repeated windows of a run start less than a window apart, so they cover all bytes between."""
    texts = rows.column("text").to_pylist()
    sizes = np.array(list(map(len, texts)))
    begins = np.cumsum(sizes) - sizes
    counts = sizes - LENGTH + 1
    run = np.repeat(np.arange(len(texts)), counts)
    inside = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    hit = repeated(b"".join(texts), begins[run] + inside)
    run, inside = run[hit], inside[hit]
    one, first = np.unique(run, return_index=True)
    last = np.append(first[1:], len(run))[: len(one)] - 1
    start = rows.column("start").to_numpy()[one]
    made = pa.table([*(rows.column(x).take(pa.array(one)) for x in KEY), pa.array((start + inside[first]).astype(np.int32)), pa.array((start + inside[last] + LENGTH).astype(np.int32))], [*KEY, "start", "end"])
    return made.filter(rows.column("single").take(pa.array(one)))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """id, mark, start and end (exclusive) of stretches of repeated bytes; they may overlap."""
    by_seed, by_text = W.partitionBy("seed"), W.partitionBy("seed", "whole")
    filed = all_runs(docs).repartition("seed").withColumns({"copies": F.count("*").over(by_text), "first": F.row_number().over(by_text.orderBy(*KEY, "start")) == 1})
    filed = filed.withColumn("mixed", (F.min("whole").over(by_seed) < F.max("whole").over(by_seed)) & (F.min("copies").over(by_seed) == 1) | F.max("again").over(by_seed))
    filed = filed.where("copies > 1 or mixed")
    # Every run of a mixed seed is sorted once, in the place where it first stands.
    place = F.struct("start", "length", "seed", (F.col("copies") == 1).alias("single"))
    per_doc = filed.groupBy(*KEY).agg(
        F.collect_list(F.when(F.col("mixed") & F.col("first"), place)).alias("sorted"),
        F.collect_list(F.when(F.col("copies") > 1, F.struct("start", (F.col("start") + F.col("length") + LENGTH - 1).alias("end")))).alias("whole"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, mark, text, places in zip(*(batch.column(x) for x in (*KEY, "text", "sorted")), strict=True):
                if places.is_valid and len(places):
                    data = text.as_py().encode()
                    out += [(x["seed"], doc.as_py(), mark.as_py(), x["start"], x["single"], data[x["start"] : x["start"] + x["length"] + LENGTH - 1]) for x in places.as_py()]
            if out:
                types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary())
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out, strict=True), types)), ["seed", *KEY, "start", "single", "text"])

    # With all columns kept, this join and the one in ``without_repeats`` share one shuffle of the texts.
    texts = docs.join(per_doc.select(*KEY, "sorted"), KEY, "left").mapInArrow(cut, "seed long, id long, mark long, start int, single boolean, text binary")
    parts = 8 * shuffle_partitions(docs.sparkSession)
    partly = texts.groupBy(F.pmod("seed", F.lit(parts)).alias("part")).applyInArrow(sort_runs, "id long, mark long, start int, end int")
    return partly.union(per_doc.select(*KEY, F.explode("whole").alias("x")).select(*KEY, "x.*"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, ``n_bytes``, ``spans`` (removed stretches, merged) and ``kept``, the bytes that stay."""
    rows = told_apart(docs)
    spans = repeated_spans(rows).groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("found"))
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, found in zip(batch.column("text"), batch.column("found"), strict=True):
                data, merged, parts, at = (text.as_py() or "").encode(), [], [], 0
                for x in found.as_py() or ():
                    if merged and x["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], x["end"])
                    else:
                        merged.append(x)
                for x in merged:
                    parts.append(data[at : x["start"]])
                    at = x["end"]
                sizes.append(len(data))
                removed.append(merged)
                kept.append(b"".join([*parts, data[at:]]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    schema = "doc_id long, n_bytes long, spans array<struct<start int, end int>>, kept binary"
    return rows.join(spans, KEY, "left").select("doc_id", "text", "found").mapInArrow(remove, schema)
