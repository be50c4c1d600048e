"""Exact search for the largest inner products with M-trees.

An inner product is no metric, but with one more coordinate that gives all stored vectors the same
length, the nearest vector is the one with the largest inner product.  The vectors are dealt into
pages: by the nearest of a few pivots, and pages that would grow past ``PAGE_ROWS`` are split by
hash.  Each page is an M-tree whose nodes keep a covering radius and the distance to their parent.
Many queries of a block go through a tree together, each to its nearest child first.  By the triangle
inequality they skip children and entries whose stored distances show that they can't reach the best
``k``, without computing their distance; a leaf is multiplied with all queries that it gets in one go.

Every block of queries meets every page, and only ``k`` rows per query leave a page.  Pruning has
a margin for rounding; the scores themselves are integers, so results are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Vectors whose distances deal the others into pages: a bounded sample, by hash of the id.
PIVOTS = 32
PAGE_ROWS = 8192
QUERY_ROWS = 4096
LEAF, FAN = 128, 8
#: Queries that go through a tree together; more would only take more memory.
TOGETHER = 1024
#: Stands for the score of no row.
LOWEST = -np.iinfo(np.int64).max


class Node:
    """A ball around ``center`` that covers all of its rows, with children or with ``rows``."""

    __slots__ = ("center", "radius", "up", "children", "ups", "radii", "rows", "row_ups")

    def __init__(self, points: np.ndarray, rows: np.ndarray, parent: np.ndarray | None):
        mine = points[rows]
        self.center = mine.mean(axis=0)
        away = np.linalg.norm(mine - self.center, axis=1)
        self.radius = float(away.max())
        self.up = 0.0 if parent is None else float(np.linalg.norm(self.center - parent))
        self.children, self.rows = [], None
        if len(rows) > LEAF and self.radius > 0:
            nearest, best = np.zeros(len(rows), int), np.full(len(rows), np.inf)
            far = int(away.argmax())
            for i in range(FAN):
                distance = np.linalg.norm(mine - mine[far], axis=1)
                nearest[distance < best] = i
                best = np.minimum(best, distance)
                far = int(best.argmax())
            groups = [group for i in range(FAN) if len(group := rows[nearest == i])]
            if len(groups) > 1:  # equal vectors stay in one leaf, however many
                self.children = [Node(points, group, self.center) for group in groups]
                self.ups = np.array([x.up for x in self.children])
                self.radii = np.array([x.radius for x in self.children])
        if not self.children:
            self.rows, self.row_ups = rows, away


class Tree:
    """An M-tree over the rows of an integer matrix, for largest inner products."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")  # of two rows, the one with the smaller id comes first
        lengths = (vectors.astype(float) ** 2).sum(axis=1)[order]
        self.most = float(lengths.max())
        points = np.column_stack([vectors[order], np.sqrt(self.most - lengths)])
        # Doubles multiply much faster than integers, and are exact for whole numbers up to 2**53.
        self.ids, self.vectors = ids[order], points[:, :-1] if self.most < 2**53 else vectors[order]
        self.root = Node(points, np.arange(len(ids)), None)

    def search(self, own: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query id, row id and score of the ``k`` best rows of every query, without rows of its ``own`` id; equal scores prefer small ids."""
        best = Best(self, own, queries, k)
        for start in range(0, len(own), TOGETHER):
            asked = np.arange(start, min(start + TOGETHER, len(own)))
            best.visit(self.root, asked, np.linalg.norm(best.points[asked] - self.root.center, axis=1))
        found = best.rows < len(self.ids)
        return np.repeat(own, found.sum(axis=1)), self.ids[best.rows[found]], best.scores[found]


class Best:
    """The best rows of a tree so far, for many queries that go through it together."""

    def __init__(self, tree: Tree, own: np.ndarray, queries: np.ndarray, k: int):
        self.points = np.column_stack([queries, np.zeros(len(queries))]).astype(float)
        self.constant = (self.points**2).sum(axis=1) + tree.most
        kind = float if self.constant.max() < 2**53 else np.int64
        self.own, self.ids, self.queries, self.vectors = own, tree.ids, queries, tree.vectors.astype(kind, copy=False)
        self.scores = np.full((len(own), k), LOWEST)
        self.rows = np.full((len(own), k), len(tree.ids))  # no row yet
        self.reach = np.full(len(own), np.inf)  # distance of the k-th best so far, and a margin for rounding

    def visit(self, node: Node, asked: np.ndarray, away: np.ndarray) -> None:
        """Search ``node`` for the queries ``asked``, which are ``away`` from its center."""
        if node.rows is not None:
            reach = self.reach[asked]
            rows = node.rows[(node.row_ups >= (away - reach).min()) & (node.row_ups <= (away + reach).max())]
            for start in range(0, len(rows), LEAF):
                self.compare(asked, rows[start : start + LEAF])
            return
        to = np.full((len(asked), len(node.children)), np.inf)
        for i, child in enumerate(node.children):
            near = np.abs(away - node.ups[i]) - node.radii[i] <= self.reach[asked]
            to[near, i] = np.linalg.norm(self.points[asked[near]] - child.center, axis=1)
        nearest = to.argmin(axis=1)
        for first in (True, False):  # what a query finds in its nearest child spares it others
            for i, child in enumerate(node.children):
                here = ((nearest == i) == first) & (to[:, i] - child.radius <= self.reach[asked])
                if here.any():
                    self.visit(child, asked[here], to[here, i])

    def compare(self, asked: np.ndarray, rows: np.ndarray) -> None:
        """Take the better ones of ``rows`` for the queries ``asked``."""
        k = self.scores.shape[1]
        products = self.queries[asked].astype(self.vectors.dtype) @ self.vectors[rows].T
        products[self.own[asked, None] == self.ids[rows]] = LOWEST
        least = self.scores[asked, -1:]
        if len(rows) > k:  # only the k best of these rows can matter
            least = np.maximum(least, np.partition(products, -k, axis=1)[:, [-k]])
        query, row = np.nonzero((products >= least) & (products > LOWEST))
        score, query, row = products[query, row].astype(np.int64), asked[query], rows[row]
        better = (score > self.scores[query, -1]) | (row < self.rows[query, -1])
        if not better.any():
            return
        changed = np.unique(query[better])
        query = np.concatenate([np.repeat(changed, k), query[better]])
        score = np.concatenate([self.scores[changed].ravel(), score[better]])
        row = np.concatenate([self.rows[changed].ravel(), row[better]])
        order = np.lexsort((row, -score, query))
        top = order[np.searchsorted(query[order], changed)[:, None] + np.arange(k)]
        self.scores[changed], self.rows[changed] = score[top], row[top]
        full = changed[self.rows[changed, -1] < len(self.ids)]
        self.reach[full] = np.sqrt(np.maximum(0, self.constant[full] - 2 * self.scores[full, -1].astype(float))) * (1 + 1e-9) + 1e-3


def matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    """Lists of integers as rows; short ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    made = np.zeros((len(column), dims), np.int64)
    made[np.arange(dims) < lengths[:, None]] = column.flatten().to_numpy()
    return made


def scaled(vectors: DataFrame, scale: int = 256, ids: str = "vec_id", values: str = "embedding") -> DataFrame:
    """vec_id and ``v``, the components as floor(scale * x), of rows without null or non-finite ones."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.col(values).isNotNull() & F.coalesce(F.forall(values, lambda x: F.coalesce(finite(x), F.lit(False))), F.lit(False))
    return vectors.where(whole).select(F.col(ids).alias("vec_id"), F.transform(values, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"))


def paged(vectors: DataFrame, dims: int) -> tuple[DataFrame, int]:
    """``vectors`` with their ``page``, and the number of pages."""
    order = F.xxhash64("vec_id")
    sample = vectors.orderBy(order, "vec_id").limit(PIVOTS).collect()
    pivots = np.array([(*x.v, *[0] * (dims - len(x.v))) for x in sample], float)

    def assign(batches):
        for batch in batches:
            rows = matrix(batch.column("v"), dims).astype(float)
            apart = (pivots**2).sum(axis=1) - 2 * rows @ pivots.T
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("v"), pa.array(apart.argmin(axis=1).astype(np.int32))], ["vec_id", "v", "pivot"])

    near = vectors.mapInArrow(assign, "vec_id long, v array<long>, pivot int")
    counts = {x.pivot: x["count"] for x in near.groupBy("pivot").count().collect()}
    first, parts, total = [], [], 0
    for pivot in range(len(sample)):
        parts.append(max(1, -(-counts.get(pivot, 0) // PAGE_ROWS)))
        first.append(total)
        total += parts[-1]
    at = F.col("pivot") + 1
    page = F.element_at(F.lit(first), at) + F.pmod(order, F.element_at(F.lit(parts), at))
    return near.select("vec_id", "v", page.cast("int").alias("page")), total


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query its ``k`` largest inner products with rows of another id.

    Both sides have vec_id and ``v`` (array of long).  Returns query_id, rank from 1, vec_id and
    score, equal scores by smaller vec_id; all rows if there are fewer than ``k``.  Queries with
    one id count once."""
    queries = queries.groupBy("vec_id").agg(F.min("v").alias("v"))
    size = vectors.agg(F.max(F.size("v")).alias("dims")).first().dims
    n = queries.count() if size else 0
    schema = "query_id long, vec_id long, score long"
    if not n:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    stored, pages = paged(vectors, size)
    blocks = -(-n // QUERY_ROWS)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = stored.withColumn("block", every(blocks)).groupBy("page", "block")
    right = queries.withColumn("block", block).withColumn("page", every(pages)).groupBy("page", "block")

    def search(page: pa.Table, asked: pa.Table) -> pa.Table:
        columns: tuple = ([], [], [])
        if page.num_rows and asked.num_rows:
            tree = Tree(page.column("vec_id").to_numpy(), matrix(page.column("v"), size))
            columns = tree.search(asked.column("vec_id").to_numpy(), matrix(asked.column("v"), size), k)
        return pa.table([pa.array(x, pa.int64()) for x in columns], ["query_id", "vec_id", "score"])

    found = left.cogroup(right).applyInArrow(search, schema)
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
