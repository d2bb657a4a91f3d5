"""Nearest neighbours by inner product with a forest of sorted hash strings.

Each tree gives every vector a long string of sign bits (which side of a random
plane it lies on) and keeps the strings in a sorted array. A query descends in
each tree to the strings that share its longest prefix. Then all trees ascend
together: the common prefix length is cut bit by bit until the trees hold enough
candidates between them, and at least as many different vectors as neighbours are
asked for. All strings with that prefix are scored exactly, in
double precision, so a bucket has no size limit. Inner products are brought to
angles by one more coordinate that gives all vectors of a block the same length.

Vectors are dealt by hash into blocks, each with a forest of its own, and queries
into groups; a task searches one block for one group and returns each query's
best of the block. No task holds more than a block and a group, whatever the
tables hold, and a vector that occurs very often is spread over all blocks. The
work grows with queries times vectors: the share of a block that is scored
(``reach``) sets the recall, at every table size alike. Evenly scattered vectors,
which have no near neighbours to speak of, need about half of it for a recall
over 0.95; vectors that lie in clusters need far less.

Defined results: null and zero vectors and those with null or non-finite
components take no part, neither as queries nor as candidates, nor do rows
without an id; only vectors of equal length are compared; equal vectors of
different ids all count, and ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 32


class PrefixForest:
    """Sorted hash strings of a block of vectors, in ``trees`` trees."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        self.trees = trees
        self.planes = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, trees * BITS))
        lengths = (vectors * vectors).sum(axis=1)
        labels = self._labels(np.column_stack([vectors, np.sqrt(np.maximum(lengths.max() - lengths, 0))]))
        self.order = np.argsort(labels, axis=1, kind="stable")
        self.labels = np.take_along_axis(labels, self.order, axis=1)

    def _labels(self, vectors: np.ndarray) -> np.ndarray:
        """One string per tree (row) and vector (column), as the bits of an integer."""
        sides = (vectors @ self.planes > 0).reshape(len(vectors), self.trees, BITS)
        return (sides @ (2.0 ** np.arange(BITS - 1, -1, -1))).astype(np.int64).T.copy()

    def candidates(self, queries: np.ndarray, wanted: int, least: np.ndarray):
        """For each query the numbers of the vectors that the trees reach together.

        Trees ascend until they hold ``wanted`` entries between them and ``least``
        different vectors (one number per query), or the whole block.
        """
        own = self._labels(np.column_stack([queries, np.zeros(len(queries))]))
        low, high = np.zeros((2, self.trees, len(queries)), np.int64)
        searching, reached = np.arange(len(queries)), np.full(len(queries), BITS)
        for free in range(BITS + 1):
            first = own[:, searching] >> free << free
            for tree in range(self.trees):
                low[tree, searching] = np.searchsorted(self.labels[tree], first[tree])
                high[tree, searching] = np.searchsorted(self.labels[tree], first[tree] + (1 << free))
            enough = (high - low)[:, searching].sum(axis=0) >= wanted
            reached[searching[enough]] = free
            searching = searching[~enough]
            if not len(searching):
                break
        for query in range(len(queries)):
            found = np.zeros(self.order.shape[1], bool)
            for tree in range(self.trees):
                found[self.order[tree, low[tree, query]:high[tree, query]]] = True
            free = reached[query]
            while np.count_nonzero(found) < least[query] and free < BITS:
                free += 1
                first = own[:, query] >> free << free
                for tree in range(self.trees):
                    ends = np.searchsorted(self.labels[tree], [first[tree], first[tree] + (1 << free)])
                    found[self.order[tree, slice(*ends)]] = True
            yield np.flatnonzero(found)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _best(ids: np.ndarray, vectors: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest inner products; equal vectors get equal scores, ties go to smaller ids."""
    rough = vectors @ query
    if len(ids) > k:
        close = rough >= np.partition(rough, -k)[-k] - 1e-9 * max(1.0, float(np.abs(rough).max()))
        ids, vectors = ids[close], vectors[close]
    scores = (vectors * query).sum(axis=1)
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def usable(vector: Column) -> Column:
    numbers = F.transform(vector, lambda x: x.cast("double"))
    bad = F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(numbers, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            trees: int = 48, reach: float = 1.0, block_rows: int = 8192, group_rows: int = 8192,
            seed: int = 13) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``id_col`` and ``score``: each query's ``k`` nearest other rows.

    Trees ascend until they hold ``reach`` times as many entries between them as
    the block has vectors; trees overlap, so fewer vectors are scored, but never fewer
    than ``k`` others while the block has them.
    """
    good = vectors.filter(F.col(id_col).isNotNull() & usable(F.col(vector_col)))
    total, asked = good.agg(F.count(F.lit(1)), F.count(F.when(is_query, 1))).first()
    blocks, groups = max(1, -(-total // block_rows)), max(1, -(-asked // group_rows))
    size = F.size(vector_col).alias("size")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n, salt: F.pmod(F.xxhash64(F.lit(salt), id_col), F.lit(n)).cast("int")
    vector = F.col(vector_col).cast("array<double>").alias("vector")
    rows = good.select(F.col(id_col).alias("id"), vector, size, dealt(blocks, 1).alias("block"), every(groups).alias("group"))
    queries = good.filter(is_query).select(
        F.col(id_col).alias("id"), vector, size, dealt(groups, 2).alias("group"), every(blocks).alias("block"))

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = {"query_id": [], "id": [], "score": []}
        if len(queries) and len(rows):
            ids, points = np.asarray(rows["id"]), _matrix(rows["vector"])
            asked, wanted = np.asarray(queries["id"]), _matrix(queries["vector"])
            forest = PrefixForest(points, trees, seed)
            # Rows with the query's own id are no neighbours.
            in_order = np.sort(ids)
            least = k + np.searchsorted(in_order, asked, "right") - np.searchsorted(in_order, asked)
            found_by_query = forest.candidates(wanted, max(k + 1, int(reach * len(ids))), least)
            for query, own, found in zip(asked, wanted, found_by_query):
                found = found[ids[found] != query]
                near, scores = _best(ids[found], points[found], own, k)
                out["query_id"].append(np.full(len(near), query))
                out["id"].append(near)
                out["score"].append(scores)
        joined = {name: np.concatenate(parts) if parts else [] for name, parts in out.items()}
        return pa.table(joined, schema=pa.schema(
            [("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())]))

    keys = ["size", "block", "group"]
    found = queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
