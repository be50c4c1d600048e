"""Documents linked by the Jaccard similarity of their word shingles, through a token-group matrix.

Texts with equal shingle sets are one node.  If two sets are similar enough, their prefixes in one
fixed order of all shingles (frequent ones last) share several shingles; ``shared_at_least`` says how
many, so a common line doesn't make two texts candidates.  Such nodes are partitioned into groups of similar ones, found by equal minimum
hashes and checked.  The matrix keeps for every group the union of its shingles and its smallest
set.  Two groups meet where they share enough prefix shingles and neither has too many that no other text has; the overlap of their unions bounds the
overlap of any two members, and only pairs of groups that pass this bound are opened and compared
set by set, the smaller group as a guest of the larger.  All members of a component need one path, not
all pairs: a comparison starts from one set, and whatever has linked to it is not compared again with
those that linked before.

No link is lost: prefixes, unions and bounds are exact, and the sample that tells frequent
shingles only decides their order.  Null texts and texts without words have no shingles and link
with nothing; a text of fewer than five words is one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lendlake.session import checkpointed

from .common import likely_in
from .components import components

SHINGLE_WORDS = 5
#: Similarity from which documents link, in percent.
PERCENT = 75
#: Documents whose shingles are counted to put frequent ones last: those in ``OFTEN`` of them or more.
SAMPLE_DOCUMENTS, OFTEN = 4000, 8
#: Minimum hashes that propose groups, and the most nodes of one proposal that meet in a task.
KEYS, GROUP_ROWS = 2, 2048
#: One shingle in so many lengthens the prefix, and as many must be shared for a link.
MORE = 12
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """The hashes with their bits spread, so that their order is random."""
    x = (x ^ (x >> np.uint64(31))) * FACTORS[1]
    x = (x ^ (x >> np.uint64(29))) * FACTORS[3]
    return x ^ (x >> np.uint64(32))


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        import xxhash

        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles."""
    words = (text or "").encode().translate(LOWER).split()
    if len(words) < SHINGLE_WORDS:
        return np.array([hashes[b" ".join([b"", *words])]] if words else [], np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = len(codes) - SHINGLE_WORDS + 1
    total = np.zeros(n, np.uint64)
    for i in range(SHINGLE_WORDS):
        total = mixed(total + codes[i : i + n] * FACTORS[i])
    return np.unique(total)


def with_sets(docs: DataFrame, make, schema: str) -> DataFrame:
    """``make(ids, sets)`` for each batch of doc_id and text, as a list of Arrow columns."""
    names = [x.split()[0] for x in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                sets = [shingles(x.as_py(), hashes) for x in part.column("text")]
                yield pa.RecordBatch.from_arrays(make(part.column("doc_id"), sets), names)
            if len(hashes) > 500_000:
                hashes.clear()

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.asarray(values, np.uint64).view(np.int64))


def node_of(found: np.ndarray) -> int:
    """Hash of a whole set; 0 for the empty one."""
    import xxhash

    return xxhash.xxh3_64_intdigest(found.tobytes()) if len(found) else 0


def frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Frequent shingles in order of hash, and in how many sampled documents each occurs."""
    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi")
    each = with_sets(texts, lambda _, sets: [signed(np.concatenate([*sets, np.array([], np.uint64)]))], "token long")
    rows = each.groupBy("token").count().where(F.col("count") >= OFTEN).toPandas()
    tokens, order = np.unique(rows["token"].to_numpy(np.int64).view(np.uint64), return_index=True)
    return tokens, rows["count"].to_numpy(np.int64)[order]


def prefix(found: np.ndarray, often: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The first shingles, rare ones first.

    Of two sets that overlap in o shingles, the first (size - o + k) of each have k in common."""
    n = len(found)
    length = n + (-PERCENT * n // 100) + 1 + n // MORE
    if n and len(often):
        at = np.minimum(np.searchsorted(often, found), len(often) - 1)
        found = found[np.lexsort((found, np.where(often[at] == found, counts[at], 0)))]
    return found[:length]


def shared_at_least(size: Column) -> Column:
    """Prefix shingles that a set of this size shares with any set it links to, as the smaller one
    has at least ``PERCENT`` of its size."""
    return 1 + F.floor(F.ceil(size * PERCENT / 100) / MORE)


def largest_partner(size: Column, free: Column) -> Column:
    """The largest set that one of this size can link to if no other has ``free`` of its shingles."""
    return F.floor((100 + PERCENT) * (size - free) / PERCENT) - size


def linked(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the number of the first set of its component, by links among ``sets``."""
    sizes = np.array([len(x) for x in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    root, left = np.full(len(sets), -1), np.arange(len(sets))
    mark = np.zeros(codes.max(initial=0) + 1, bool)
    flat = codes
    while len(left):
        first = left[0]
        root[first], waiting, left = first, [first], left[1:]
        flat = np.concatenate([codes[starts[i] : starts[i + 1]] for i in left]) if len(left) else codes[:0]
        while waiting and len(left):
            i = waiting.pop()
            mark[:] = False
            mark[codes[starts[i] : starts[i + 1]]] = True
            ends = np.cumsum(sizes[left])
            common = np.add.reduceat(mark[flat], ends - sizes[left], dtype=np.int64)
            near = 100 * common >= PERCENT * (sizes[i] + sizes[left] - common)
            if near.any():
                root[left[near]] = first
                waiting += left[near].tolist()
                flat = flat[np.repeat(~near, sizes[left])]
                left = left[~near]
    return root


def unpacked(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), np.uint64) for x in column]


def links(members: pa.Table) -> pa.Table:
    """Edges (a, b) from each node of a block to the first node of its component there."""
    nodes = members.column("node").to_numpy()
    root = linked(unpacked(members.column("shingles")))
    return pa.table([nodes, nodes[root]], ["a", "b"])


def unions(members: pa.Table) -> pa.Table:
    """One row of the matrix: a group's shingles, the size of its smallest set and the number of sets."""
    sets = unpacked(members.column("shingles"))
    return pa.table([members.column("group")[:1], pa.array([np.unique(np.concatenate(sets)).tobytes()]), pa.array([min(map(len, sets))]), pa.array([len(sets)])],
                    ["group", "tokens", "least", "members"])


def qualifying(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of groups whose unions overlap enough for some pair of members to link, the larger group as host."""
    for batch in batches:
        sizes = zip(batch.column("left_least").to_pylist(), batch.column("right_least").to_pylist(), strict=True)
        # Linked sets overlap in this share of the larger one and of both sizes together.
        need = [max(-(-PERCENT * max(pair) // 100), -(-PERCENT * sum(pair) // (100 + PERCENT))) for pair in sizes]
        common = [
            len(np.intersect1d(np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64), assume_unique=True))
            for a, b in zip(batch.column("left_tokens"), batch.column("right_tokens"), strict=True)
        ]
        swap = pc.less(batch.column("left_members"), batch.column("right_members"))
        host, guest = (pc.if_else(swap, batch.column(a), batch.column(b)) for a, b in (("right", "left"), ("left", "right")))
        enough = pa.array([a >= b for a, b in zip(common, need, strict=True)], pa.bool_())
        yield pa.RecordBatch.from_arrays([host, guest], ["host", "guest"]).filter(enough)


def opened(pairs: DataFrame, grouped: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between the members of those pairs of groups whose unions overlap enough."""
    pairs = checkpointed(pairs)
    active = pairs.select(F.explode(F.array("left", "right")).alias("group")).distinct()
    members = grouped.join(active, "group").select("node", "group").join(sets, "node")
    matrix = checkpointed(members.groupBy("group").applyInArrow(unions, "group long, tokens binary, least long, members long"))
    for side in ("left", "right"):
        pairs = pairs.join(matrix.select(F.col("group").alias(side), *(F.col(x).alias(f"{side}_{x}") for x in ("tokens", "least", "members"))), side)
    close = checkpointed(pairs.mapInArrow(qualifying, "host long, guest long"))
    # The smaller group of a pair goes to the larger one, whose members then move once for all guests of a part.
    hosts = close.groupBy("host").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("parts"))
    guests = close.join(hosts, "host").select("host", F.pmod(F.xxhash64("guest"), "parts").alias("part"), F.col("guest").alias("group"))
    hosts = hosts.select("host", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("host").alias("group"))
    return hosts.union(guests).join(members, "group").groupBy("host", "part").applyInArrow(links, "a long, b long")


def similar_documents(docs: DataFrame) -> DataFrame:
    """Per document doc_id, ``n_shingles`` and ``component_id``, the smallest doc_id it links to."""
    often, counts = frequent_shingles(docs)
    shared = docs.sparkSession.sparkContext.broadcast((often, counts))

    def describe(ids, sets):
        keys = [[int((x * f ^ (x >> np.uint64(7))).min()) if len(x) else 0 for f in FACTORS[:KEYS]] for x in sets]
        rare = [prefix(x, *shared.value) for x in sets]
        ends = np.cumsum([0, *map(len, rare)]).astype(np.int32)
        tokens = pa.ListArray.from_arrays(pa.array(ends), signed(np.concatenate([*rare, np.array([], np.uint64)])))
        key_ends = np.arange(0, KEYS * len(sets) + 1, KEYS, dtype=np.int32)
        return [ids, pa.array([len(x) for x in sets], pa.int64()), signed(np.array([node_of(x) for x in sets], np.uint64)),
                pa.ListArray.from_arrays(pa.array(key_ends), signed(np.array(keys, np.uint64).reshape(-1))), tokens]

    described = checkpointed(with_sets(docs, describe, "doc_id long, n long, node long, keys array<long>, tokens array<long>"))
    # Nodes that share enough prefix shingles with others.
    nodes = described.where("n > 0")
    token = W.partitionBy("token")
    posted = nodes.select("node", F.explode("tokens").alias("token")).withColumns({"low": F.min("node").over(token), "high": F.max("node").over(token)})
    posted = checkpointed(posted.where("low < high").select("node", "token").distinct())
    each = nodes.groupBy("node").agg(F.min(F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "n", "keys", F.size("tokens").alias("length"))).alias("x")).select("node", "x.*")
    counts = posted.groupBy("node").agg(F.count("*").alias("shared"))
    most = largest_partner(F.col("n"), F.col("length") - F.col("shared")).alias("most")
    one = checkpointed(each.join(counts, "node").where(F.col("shared") >= shared_at_least(F.col("n"))).select(
        "node", "nameless", "doc_id", "n", "keys", most, (F.col("n") - F.col("length")).alias("rest")))
    ids = one.where("not nameless").select("doc_id")
    texts = likely_in(docs.select("doc_id", "text"), ids, "doc_id").join(ids, "doc_id")
    pack = lambda _, sets: [signed(np.array([node_of(x) for x in sets], np.uint64)), pa.array([x.tobytes() for x in sets], pa.binary())]
    sets = with_sets(texts, pack, "node long, shingles binary")
    if not one.where("nameless").isEmpty():  # texts that only documents without an id have
        others = with_sets(docs.where("doc_id is null"), pack, "node long, shingles binary")
        sets = sets.union(others.join(one.where("nameless").select("node"), "node", "left_semi").dropDuplicates(["node"]))
    sets = checkpointed(sets)
    # Groups of similar nodes.
    keyed = one.select("node", F.posexplode("keys").alias("k", "key"))
    sized = keyed.groupBy("k", "key").count().where(F.col("count") > 1)
    part = F.pmod(F.xxhash64("node"), F.ceil(F.col("count") / GROUP_ROWS)).alias("part")
    blocks = keyed.join(sized, ["k", "key"]).select("k", "key", part, "node").join(sets, "node")
    inside = checkpointed(blocks.groupBy("k", "key", "part").applyInArrow(links, "a long, b long"))
    first = inside.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("group"))
    found = components(inside)
    grouped = checkpointed(one.join(first, "node", "left").join(found, "node", "left").select(
        "node", F.coalesce("group", "node").alias("group"), F.coalesce("root", "node").alias("root"), "n", "most", "rest"))
    # Pairs of groups that share enough prefix shingles, bounded by their unions, then opened.
    # Groups that a chain of links already connects need no comparison.
    index = posted.join(grouped, "node").groupBy("token", "group", "root").agg(F.min("n").alias("least"), F.max("most").alias("most"), F.max("rest").alias("rest"))
    left, right = (index.select("token", *(F.col(x).alias(f"{side}_{x}") for x in ("group", "root", "least", "most", "rest"))) for side in ("left", "right"))
    fitting = "left_group < right_group and left_root <> right_root and left_least <= right_most and right_least <= left_most"
    pairs = left.join(right, "token").where(fitting).groupBy(F.col("left_group").alias("left"), F.col("right_group").alias("right"), "left_root", "right_root").agg(
        F.count("*").alias("shared"), F.min("left_least").alias("left_least"), F.min("right_least").alias("right_least"), F.max(F.greatest("left_rest", "right_rest")).alias("rest"))
    # Two linked sets share all of their overlap but what lies behind the prefix of one of them.
    overlap = F.ceil(PERCENT * (F.col("left_least") + F.col("right_least")) / (100 + PERCENT))
    needed = F.greatest(shared_at_least(F.least("left_least", "right_least")), overlap - F.col("rest"))
    rest = pairs.where(F.col("shared") >= needed).select("left", "right")
    roots = components(checkpointed(inside.union(opened(rest, grouped, sets))))
    # Components over all links, told by their smallest document.
    named = described.select("doc_id", "n", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = named.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return named.join(smallest, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"))
