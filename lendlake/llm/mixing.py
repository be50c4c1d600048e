"""Mixing sources to target weights by a multivariate-hypergeometric splitting tree.

Every source is a stream of words: its documents in a seeded random order, repeated as often as
its target needs.  The targets share a total by weight, none above ``MOST`` times its source.
The streams are cut into blocks of ``block_words``; the number of blocks that a source owes is
its quota.  A tree then halves the quotas among the output shards: at each node the left half's
share of every source is one draw from the multivariate hypergeometric distribution, so the
shards' blocks add up to the quotas exactly and every shard is a fair sample of the mix.  A shard
takes its blocks from where the shard before it stopped, hence disjoint ones, and ``order`` is a
random key by which a writer shuffles inside a shard.

All expressions are Spark's own.  Nothing depends on partitioning, so reruns agree.  Null texts
have no words, a null source is a source of its own, and documents without words take no part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .common import WORD, shuffle_partitions, text_or_empty

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST = 2
DEPTH = 4
BLOCK_WORDS = 4096
SEED = 17


def n_words(text: str = "text") -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``source``, ``source_size`` and its ``target`` from one row per source.

    Weights repeat over the sources in code point order, null last.  With the sources ordered by
    limit per weight, those that reach their limit come first; what is left for one weight then
    has its greatest value where the first source below its limit stands."""
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), (place - 1) % len(weights) + 1)
    step = sizes.select("source", "source_size", weight.cast("double").alias("weight"), (MOST * F.col("source_size")).cast("double").alias("limit"))
    rise = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = W.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.sum("limit").over(rise.rowsBetween(W.unboundedPreceding, -1))
    whole = share * F.sum("source_size").over(everything)
    step = step.withColumn("unit", F.coalesce(left, whole) / F.sum("weight").over(rise.rowsBetween(0, W.unboundedFollowing)))
    return step.select("source", "source_size", F.least("limit", F.max("unit").over(everything) * F.col("weight")).alias("target"))


def hypergeometric(population: str, marked: str, drawn: str, chance: str) -> str:
    """SQL for one hypergeometric draw by inversion, over 9 standard deviations about the mean."""
    share = f"({marked} / {population})"
    mean, spread = f"({drawn} * {share})", f"9 * sqrt({drawn} * {share} * (1 - {share})) + 2"
    low = f"greatest(0L, {drawn} + {marked} - {population}, cast(floor({mean} - ({spread})) as bigint))"
    high = f"least({marked}, {drawn}, cast(ceil({mean} + {spread}) as bigint))"
    ratio = f"(({marked} - k) * 1D * ({drawn} - k)) / ((k + 1D) * ({population} - {marked} - {drawn} + k + 1D))"
    total = f"aggregate(ks, struct(1D as w, 0D as t), (a, k) -> struct(a.w * {ratio} as w, a.t + a.w as t), a -> a.t)"
    pick = (f"aggregate(ks, struct(1D as w, {chance} * {total} as t, -1L as x), (a, k) -> struct(a.w * {ratio} as w, a.t - a.w as t, "
            f"if(a.x < 0 and a.t <= a.w, k, a.x) as x), a -> if(a.x < 0, element_at(ks, -1), a.x))")
    return f"if({population} <= 0, 0L, element_at(transform(array(sequence({low}, {high})), ks -> {pick}), 1))"


def shard_ends(quotas: DataFrame, depth: int = DEPTH, seed: int = SEED) -> DataFrame:
    """Per source the blocks up to each shard's end, as an array of 2**depth running counts.

    ``quotas`` has one row per source with its ``blocks``; the tree works on one array of them."""
    order = F.struct(F.col("source").isNull().alias("none"), F.col("source"), F.col("blocks"))
    tree = quotas.groupBy().agg(F.sort_array(F.collect_list(order)).alias("sources")).select(
        "sources", F.transform("sources", lambda x: x["blocks"]).alias("counts"), F.lit(0).alias("node"))
    draw = hypergeometric("s.population", "n", "s.drawn", f"((xxhash64({seed}, level, node, size(s.taken)) & 9007199254740991L) / 9007199254740992D)")
    split = (
        "aggregate(counts, struct(total as population, cast(ceil(total / 2) as bigint) as drawn, cast(array() as array<bigint>) as taken), "
        f"(s, n) -> element_at(transform(array({draw}), x -> struct(s.population - n as population, s.drawn - x as drawn, array_append(s.taken, x) as taken)), 1), s -> s.taken)"
    )
    for level in range(depth):
        tree = tree.withColumns({"level": F.lit(level), "total": F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)})
        tree = tree.withColumn("left", F.expr(split))
        right = F.zip_with("counts", "left", lambda a, b: a - b)
        tree = tree.select("sources", F.posexplode(F.array("left", right)).alias("side", "counts"), "node").select(
            "sources", "counts", (2 * F.col("node") + F.col("side")).alias("node"))
    leaves = tree.select("node", F.explode(F.arrays_zip("sources", "counts")).alias("x")).select(
        F.col("x.sources.source").alias("source"), "node", F.col("x.counts").alias("blocks"))
    running = F.sum("blocks").over(W.partitionBy("source").orderBy("node"))
    return leaves.select("source", F.struct("node", running.alias("end")).alias("x")).groupBy("source").agg(
        F.transform(F.sort_array(F.collect_list("x")), lambda x: x["end"]).alias("ends"))


def mix(docs: DataFrame, carry: bool = False, weights: Sequence[int] = WEIGHTS, share: float = SHARE,
        depth: int = DEPTH, block_words: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """Per document what the mix takes of it.

    Returns doc_id, source, size, source_size, target and ``draws``: an array with one entry per
    repetition that takes words of the document, of ``shard``, ``words`` (from its start) and
    ``order``.  With ``carry`` the struct ``row`` holds all columns of ``docs``."""
    sized = docs.select(
        "doc_id", "source", n_words().alias("size"), F.xxhash64(F.lit(seed), "doc_id").alias("key"),
        *([F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")] if carry else []))
    # The order of a source is by key.  Buckets of the key's leading bits let many tasks share a
    # large source: each sums its own bucket, and a small table has the words of those before it.
    bits = max(6, shuffle_partitions(docs.sparkSession).bit_length())
    sized = sized.withColumn("bucket", F.shiftright("key", 64 - bits))
    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    sources = buckets.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sources, weights, share).withColumn("owed", F.round("target").cast("long"))
    ends = shard_ends(targets.select("source", F.ceil(F.col("owed") / block_words).alias("blocks")), depth, seed)
    before = F.sum("words").over(W.partitionBy("source").orderBy("bucket")) - F.col("words")
    known = buckets.withColumn("before", before).drop("words")
    for other in (targets, ends):
        other = other.withColumnRenamed("source", "same")
        known = known.join(other, known.source.eqNullSafe(other.same)).drop("same")
    known = known.withColumnsRenamed({"source": "same", "bucket": "part"})
    inside = F.sum("size").over(W.partitionBy("source", "bucket").orderBy("key", "doc_id", "size").rowsBetween(W.unboundedPreceding, 0)) - F.col("size")
    placed = sized.withColumn("inside", inside)
    placed = placed.join(known, placed.source.eqNullSafe(known.same) & (placed.bucket == known.part))

    def draw(turn: int) -> Column:
        at = turn * F.col("source_size") + F.col("before") + F.col("inside")
        block = F.floor(at / block_words)
        return F.struct(
            F.size(F.filter("ends", lambda end: end <= block)).alias("shard"),
            F.greatest(F.lit(0).cast("long"), F.least("size", F.col("owed") - at)).alias("words"),
            F.xxhash64(F.lit(seed), F.lit(turn), "key").alias("order"))

    draws = F.filter(F.array(*map(draw, range(MOST))), lambda x: x["words"] > 0)
    return placed.select("doc_id", "source", "size", "source_size", "target", draws.alias("draws"), *(["row"] if carry else []))


def taken(draws: str = "draws") -> Column:
    """Words that the mix takes of a document, repetitions counted."""
    return F.aggregate(draws, F.lit(0).cast("long"), lambda total, x: total + x["words"])


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as the mix takes it, with their columns.

    Only whole documents: where a source's quota ends inside a document, the copy stays if the
    quota covers at least half of it."""
    drawn = mix(docs, carry=True, **options)
    whole = F.filter("draws", lambda x: 2 * x["words"] >= F.col("size"))
    return drawn.select("row", F.explode(whole)).select("row.*")
