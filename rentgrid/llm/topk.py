"""Exact top-k search by inner product with a KD-tree for each shard of the candidates.

Shards hold a bounded number of vectors.  A tree splits its shard at medians and keeps a tight bounding box
for each node.  The largest inner product that a box allows bounds every vector below it.  The search goes down
from the root, always into the open box with the highest bound, until that bound falls below the k-th score
found; branches that stay closed cost nothing.  Queries first search one shard, and take the k-th score found there along
to all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.llm.storage import cut_lineage

SHARD_VECTORS = 8192
LEAF_VECTORS = 128
QUERY_ROWS = 512
NONE = np.iinfo(np.int64).min
EXACT = float(1 << 53)  # sums of products below this are exact in double precision


class BoxTree:
    """A KD-tree whose nodes, inner ones too, have tight bounding boxes; inner products are exact integers."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.rows: list[np.ndarray | None] = []  # of each leaf
        self.children: list[tuple[int, int]] = []
        boxes, rest = [], [(np.argsort(ids, kind="stable"), None)]
        while rest:
            rows, parent = rest.pop()
            number, own = len(boxes), vectors[rows]
            boxes.append((own.min(axis=0), own.max(axis=0)))
            if parent is not None:
                self.children[parent] = (self.children[parent][1], number)
            self.children.append((number, number))
            if len(rows) <= LEAF_VECTORS:
                self.rows.append(rows)
                continue
            self.rows.append(None)
            spread = boxes[-1][1] - boxes[-1][0]
            # Equal vectors can't be split by value; their order by id serves ties.
            order = rows[np.argsort(own[:, spread.argmax()], kind="stable")] if len(spread) and spread.max() else rows
            rest += [(np.sort(order[:len(order) // 2]), number), (np.sort(order[len(order) // 2:]), number)]
        self.low, self.high = np.array([x for x, _ in boxes]), np.array([x for _, x in boxes])
        self.child = np.array(self.children)
        self.is_leaf = np.array([rows is not None for rows in self.rows])
        self.scanned = 0  # leaves read, summed over queries

    def _bound(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """The largest inner product that each query can have in the box of its node."""
        return (np.maximum(queries, 0) * self.high[nodes] + np.minimum(queries, 0) * self.low[nodes]).sum(axis=1)

    def search(self, ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the best k for each query, its own id left out; only those at `floor` or above count.

        In each step every query takes the node of its frontier with the highest bound: an inner node is replaced by
        its two children, a leaf is read.  A query ends when that bound is below its k-th score.
        """
        n = len(queries)
        frontier = np.full((n, len(self.rows)), NONE, queries.dtype)
        frontier[:, 0] = self._bound(queries, np.zeros(n, int))
        scores, found = np.full((n, k), NONE), np.full((n, k), np.iinfo(np.int64).max)
        active = np.arange(n)
        while len(active):
            node = frontier[active].argmax(axis=1)
            best = frontier[active, node]
            stays = (best >= np.maximum(scores[active, -1], floor[active])) & (best > NONE)
            active, node = active[stays], node[stays]
            frontier[active, node] = NONE
            leaf = self.is_leaf[node]
            for side in (0, 1):
                who, child = active[~leaf], self.child[node[~leaf], side]
                frontier[who, child] = self._bound(queries[who], child)
            self.scanned += int(leaf.sum())
            for number in np.unique(node[leaf]):
                who, rows = active[leaf & (node == number)], self.rows[number]
                own = self.ids[rows]
                new = (queries[who] @ self.vectors[rows].T).astype(np.int64)
                new[own[None, :] == ids[who, None]] = NONE
                both = np.concatenate([scores[who], new], axis=1)
                names = np.concatenate([found[who], np.broadcast_to(own, new.shape)], axis=1)
                order = np.lexsort((names, -np.maximum(both, NONE + 1)))[:, :k]
                scores[who], found[who] = np.take_along_axis(both, order, 1), np.take_along_axis(names, order, 1)
        scores[scores < floor[:, None]] = NONE
        return scores, found


def integer_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, vector): floor(scale * x) of each component; vectors with null or non-finite parts are left out.

    Rows that repeat a vec_id count once, with the smallest of their vectors.
    """
    def whole(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    doubles = F.col("embedding").cast("array<double>")
    usable = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall(doubles, whole)
    scaled = F.transform(doubles, lambda x: F.floor(x * scale).cast("long"))
    return vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("vector")).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _padded(rows: list[list[int]], width: int, kind: type) -> np.ndarray:
    out = np.zeros((len(rows), width), kind)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def _searched(rows: DataFrame, k: int, width: int, kind_of_number: type) -> DataFrame:
    """Hits of the queries in their shards; rows: shard, floor (null for candidates), vec_id, vector.

    `kind_of_number` is the number type of the products: float where it is exact, since it is faster, or else np.int64.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tree, ids, vectors = None, None, [], []
        for batch in batches:
            for at in range(0, len(batch), QUERY_ROWS):
                part = batch.slice(at, QUERY_ROWS).to_pydict()
                begin = 0
                while begin < len(part["shard"]):
                    kind = (part["shard"][begin], part["floor"][begin] is None)
                    end = begin
                    while end < len(part["shard"]) and (part["shard"][end], part["floor"][end] is None) == kind:
                        end += 1
                    if kind[0] != shard:
                        shard, tree, ids, vectors = kind[0], None, [], []
                    rows_ids, rows_vectors = part["vec_id"][begin:end], _padded(part["vector"][begin:end], width, kind_of_number)
                    if kind[1]:
                        ids += rows_ids
                        vectors.append(rows_vectors)
                    elif ids:
                        tree = tree or BoxTree(np.array(ids, np.int64), np.concatenate(vectors))
                        query_ids = np.array(rows_ids, np.int64)
                        scores, found = tree.search(query_ids, rows_vectors, np.array(part["floor"][begin:end], np.int64), k)
                        hit = scores != NONE
                        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(query_ids, hit.sum(axis=1))), pa.array(found[hit]), pa.array(scores[hit])], ["query_id", "vec_id", "score"])
                    begin = end

    # Within a shard its candidates come first, then the queries stream through.
    placed = rows.repartition("shard").sortWithinPartitions("shard", F.col("floor").isNotNull(), "vec_id")
    return placed.select("shard", "floor", "vec_id", "vector").mapInArrow(search, "query_id long, vec_id long, score long")


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query among all other vectors.

    `vectors` has vec_id and embedding; `queries` is a condition on vec_id that picks the queries.  Components
    are turned into floor(scale * x) and scores are exact integers.  Ties go to the smaller vec_id.

    Vectors that are null, or hold a null or non-finite component, take no part, nor do rows without a vec_id.
    A vector shorter than others counts as padded with zeros.  Rows that repeat a vec_id count once.  With
    fewer than k other vectors all are returned; an empty table gives an empty table.
    """
    rows = cut_lineage(integer_vectors(vectors, scale))
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width"), F.max(F.expr("aggregate(vector, 0L, (m, x) -> greatest(m, abs(x)))")).alias("largest")).first()
    width = size.width or 0
    highest = width * (size.largest or 0) ** 2
    if highest > -NONE - 1:
        raise ValueError("scores of these vectors do not fit a long; use a smaller scale")
    kind = float if highest < EXACT else np.int64
    shards = max(1, -(-size.n // SHARD_VECTORS))
    home = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    candidates = rows.select(home.alias("shard"), F.lit(None).cast("long").alias("floor"), "vec_id", "vector")
    asked = rows.where(queries)
    near = asked.select(home.alias("shard"), F.lit(NONE + 1).cast("long").alias("floor"), "vec_id", "vector")
    first = cut_lineage(_searched(candidates.unionByName(near), k, width, kind))
    if shards == 1:
        return _best(first, k).select("query_id", "rank", "vec_id", "score")
    floors = _best(first, k).where(F.col("rank") == k).select("query_id", F.col("score").alias("kth"))
    others = F.explode(F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != home))
    far = asked.join(floors, asked["vec_id"] == floors["query_id"], "left").select(others.alias("shard"), F.coalesce("kth", F.lit(NONE + 1)).cast("long").alias("floor"), "vec_id", "vector")
    return _best(first.unionByName(_searched(candidates.unionByName(far), k, width, kind)), k).select("query_id", "rank", "vec_id", "score")
