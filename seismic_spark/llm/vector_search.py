"""Nearest neighbours by largest inner product, with vantage-point trees per shard.

Vectors are dealt by hash into shards of about ``shard_rows``. For each shard one task
builds a tree: a vantage point splits the vectors into a near and a far half, and so on
down to small leaves. One more coordinate per vector makes all of a shard equally long, so
that the largest inner product is the smallest distance and the triangle inequality
holds. Queries stream past the tree in blocks. A half is skipped if its least
possible distance times ``relax`` exceeds the worst of the ``k`` found so far:
``relax`` = 1 is exact, larger values skip more and may miss neighbours.

Vectors that are null, zero, or hold null or non-finite components take no part, and vectors
are compared with those of their own length only. Equal scores go to the smaller id;
a query never finds rows with its own id. Rows without an id take no part.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 1 << 14
LEAF_ROWS = 128
QUERY_BLOCK = 1024
_ROUNDING = 1e-12  # more than the rounding error of a product of two vectors, relative to their lengths


@dataclass
class Node:
    """Rows ``start`` to ``stop`` of the tree's order, all within ``low`` to ``high`` of the parent's vantage point."""

    start: int
    stop: int
    low: float
    high: float
    vantage: np.ndarray | None = None
    halves: tuple[Node, Node] | None = None


class VantageTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 5):
        norms = (vectors * vectors).sum(axis=1)
        self.reach = norms.max()
        points = np.column_stack([vectors, np.sqrt(np.maximum(self.reach - norms, 0))])
        order, rng = np.arange(len(ids)), np.random.default_rng(seed)
        self.root = Node(0, len(ids), 0.0, np.inf)
        todo = [self.root]
        while todo:
            node = todo.pop()
            if node.stop - node.start <= LEAF_ROWS:
                continue
            rows = order[node.start : node.stop]
            node.vantage = points[rng.choice(rows)]
            far = np.sqrt(((points[rows] - node.vantage) ** 2).sum(axis=1))
            half = len(rows) // 2
            by = np.argpartition(far, half)
            order[node.start : node.stop], far = rows[by], far[by]
            middle = node.start + half
            near, rest = far[:half], far[half:]
            node.halves = Node(node.start, middle, near.min(), near.max()), Node(middle, node.stop, rest.min(), rest.max())
            todo += node.halves
        self.ids, self.vectors = ids[order], vectors[order]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """The ids and inner products of the ``k`` best rows for each query, best first; -inf where there are fewer."""
        n = len(queries)
        scores, rows = np.full((n, k), -np.inf), np.full((n, k), -1, np.int64)
        norms = (queries * queries).sum(axis=1)
        points = np.column_stack([queries, np.zeros(n)])
        # Squared distances are differences of much larger numbers, so their error is in proportion to those.
        limit = lambda q: np.sqrt(np.maximum(self.reach + norms[q] - 2 * scores[q, -1], 0) + _ROUNDING * (self.reach + norms[q]))

        def visit(node: Node, q: np.ndarray) -> None:
            if node.halves is None:
                self._look_up(node, q, query_ids, queries, scores, rows)
                return
            away = np.sqrt(((points[q] - node.vantage) ** 2).sum(axis=1))
            near, far = node.halves
            closer = away - near.high < far.low - away
            for prefer, then in ((closer, (near, far)), (~closer, (far, near))):
                some, distance = q[prefer], away[prefer]
                for half in then:
                    least = np.maximum(distance - half.high, half.low - distance)
                    go = least * relax <= limit(some)
                    if go.any():
                        visit(half, some[go])

        visit(self.root, np.arange(n))
        return np.where(rows >= 0, self.ids[rows], -1), scores

    def _look_up(self, leaf: Node, q, query_ids, queries, scores, rows) -> None:
        """Compare queries ``q`` with all rows of a leaf and keep the best."""
        found = queries[q] @ self.vectors[leaf.start : leaf.stop].T
        found[query_ids[q, None] == self.ids[None, leaf.start : leaf.stop]] = -np.inf
        slack = _ROUNDING * np.sqrt(self.reach * (queries[q] * queries[q]).sum(axis=1, keepdims=True))
        better = (found >= scores[q, -1:] - slack) & (found > -np.inf)
        some = np.flatnonzero(better.any(axis=1))
        for i in some:
            query, at = q[i], leaf.start + np.flatnonzero(better[i])
            exact = (self.vectors[at] * queries[query]).sum(axis=1)  # the same for equal vectors, unlike a matrix product
            all_scores, all_rows = np.concatenate([scores[query], exact]), np.concatenate([rows[query], at])
            best = np.lexsort((self.ids[all_rows], -all_scores))[: scores.shape[1]]
            scores[query], rows[query] = all_scores[best], all_rows[best]


def _usable(df: DataFrame) -> DataFrame:
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.filter(F.col("id").isNotNull() & finite & F.exists(vector, lambda x: x != 0))


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, relax: float = 1.0, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of each query's ``k`` best rows.

    Both inputs have ``id`` (bigint) and ``vector`` (array of numbers).
    """
    spark = vectors.sparkSession
    narrow = lambda df: _usable(df.select("id", F.col("vector").cast("array<double>").alias("vector")))
    base, asked = narrow(vectors), narrow(queries)
    shards = max(1, -(-base.count() // shard_rows))
    base = base.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).withColumn("asks", F.lit(0))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumn("asks", F.lit(1))
    keys = [F.size("vector").alias("size"), "shard", "asks", "id", "vector"]
    order = ["size", "shard", "asks"]
    parts = max(shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = base.select(*keys).unionByName(asked.select(*keys)).repartition(parts, "size", "shard").sortWithinPartitions(*order)

    def search(batches):
        key, ids, held, tree = None, [], [], None
        for batch in batches:
            table = np.column_stack([batch.column(c).to_numpy() for c in order])
            cuts = [0, *(np.flatnonzero((table[1:] != table[:-1]).any(axis=1)) + 1), len(table)]
            for start, stop in zip(cuts, cuts[1:], strict=False):
                if start == stop:
                    continue
                size, shard, asks = table[start]
                if key != (size, shard):
                    key, ids, held, tree = (size, shard), [], [], None
                part = batch.slice(start, stop - start)
                own = part.column("id").to_numpy()
                values = part.column("vector").flatten().to_numpy().reshape(-1, size)
                if not asks:
                    ids.append(own)
                    held.append(values)
                    continue
                if tree is None and ids:
                    tree, ids, held = VantageTree(np.concatenate(ids), np.concatenate(held)), [], []
                for at in range(0, len(own) if tree else 0, QUERY_BLOCK):
                    block = slice(at, at + QUERY_BLOCK)
                    found, scores = tree.search(own[block], values[block], k, relax)
                    real = scores > -np.inf
                    asked_by = np.repeat(own[block], k).reshape(-1, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(asked_by[real]), pa.array(found[real]), pa.array(scores[real])], names=["query_id", "id", "score"]
                    )

    found = rows.mapInArrow(search, "query_id bigint, id bigint, score double")
    found = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))  # for repeated ids
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
