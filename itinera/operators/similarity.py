"""Top-k cosine neighbours for every item of a vector table.

Exact search is blocked. Items are hashed into B blocks of about
``block_size``; the work unit is a pair of blocks (query block i, candidate
block j). Each query row is copied to the B pairs of its block and each
candidate row to the B pairs of its block, then the two sides are cogrouped by
the pair. A task therefore holds at most two blocks, multiplies them with NumPy
and emits only the k best candidates of each query, never all pairs. A final
window per query keeps the k best of its B partial lists (at most B·k rows).
Nothing is collected to the driver and no group grows with the table.

Clustered search groups the unit vectors with Spark ML k-means. Each candidate
lives in its nearest cluster. A query first probes its ``n_probe`` nearest
clusters. Its k-th best similarity so far then rules out every cluster whose
centre is too far away, given the largest angle between that centre and its
members; the query goes on to all others. So nothing is missed: where
vectors form clusters few are probed, and where they are scattered evenly many are.
Large clusters are split into sub-blocks so that one cluster
holding a large share of the items never becomes one task; the per-cluster
sub-block counts are a table with one row per cluster.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itinera.operators.ranking import unit
from itinera.session import cut_lineage

OUT_SCHEMA = T.StructType(
    [
        T.StructField("item", T.StringType()),
        T.StructField("neighbour", T.StringType()),
        T.StructField("neighbour_key", T.StringType()),
        T.StructField("similarity", T.DoubleType()),
    ]
)

# Cosines that agree to this many digits count as equal.
TIE_DIGITS = 10


def _unit_items(items: DataFrame, id_col: str, key_col: str, vec_col: str) -> DataFrame:
    """``item``, ``key`` (tie order, as a sortable string) and unit ``vec``; zero vectors dropped."""
    key = F.col(key_col)
    if not isinstance(items.schema[key_col].dataType, T.StringType):
        key = F.lpad(key.cast("bigint").cast("string"), 20, "0")
    vec = unit(F.col(vec_col).cast("array<double>"))
    return items.select(F.col(id_col).cast("string").alias("item"), key.alias("key"), vec.alias("vec")).filter("vec is not null")


def _top_k_kernel(k: int):
    def run(queries: pd.DataFrame, cands: pd.DataFrame) -> pd.DataFrame:
        cands = cands.rename(columns={"c_item": "item", "c_key": "key", "c_vec": "vec"})
        if queries.empty or cands.empty:
            return pd.DataFrame()
        cands = cands.sort_values("key", kind="stable").reset_index(drop=True)
        q = np.stack(queries["vec"].to_numpy()).astype(np.float64)
        c = np.stack(cands["vec"].to_numpy()).astype(np.float64)
        sims = q @ c.T
        same = queries["item"].to_numpy()[:, None] == cands["item"].to_numpy()[None, :]
        sims[same] = -np.inf
        take = min(k, c.shape[0])
        # Equal vectors can differ in the last bits of their cosines; they tie, and the smaller key comes first.
        order = np.argsort(-np.round(sims, TIE_DIGITS), axis=1, kind="stable")[:, :take]
        rows_q = np.repeat(np.arange(q.shape[0]), take)
        cols = order.reshape(-1)
        vals = sims[rows_q, cols]
        keep = np.isfinite(vals)
        return pd.DataFrame(
            {
                "item": queries["item"].to_numpy()[rows_q[keep]],
                "neighbour": cands["item"].to_numpy()[cols[keep]],
                "neighbour_key": cands["key"].to_numpy()[cols[keep]],
                "similarity": np.clip(vals[keep], -1.0, 1.0),
            }
        )

    return run


def _final_top_k(partial: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("item").orderBy(F.round("similarity", TIE_DIGITS).desc(), F.asc("neighbour_key"))
    return (
        partial.dropDuplicates(["item", "neighbour"])
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("item", "neighbour", F.col("rank").cast("int"), "similarity")
    )


def exact_top_k(items: DataFrame, id_col: str, key_col: str, vec_col: str, k: int = 10,
                block_size: int = 2048, n_items: int | None = None) -> DataFrame:
    """``item``, ``neighbour``, ``rank`` 1..k and exact cosine ``similarity``; ties by smaller key."""
    vectors = _unit_items(items, id_col, key_col, vec_col)
    if n_items is None:
        n_items = vectors.count()
    blocks = max(1, math.ceil(n_items / block_size))
    # An int, like the grid: Spark sends equal numbers of different types to different partitions.
    block = F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int")
    grid = F.sequence(F.lit(0), F.lit(blocks - 1))
    queries = vectors.select("item", "key", "vec", block.alias("qb"), F.explode(grid).alias("cb"))
    cands = vectors.select(F.col("item").alias("c_item"), F.col("key").alias("c_key"), F.col("vec").alias("c_vec"),
                        block.alias("cb"), F.explode(grid).alias("qb"))
    partial = (
        queries.groupBy("qb", "cb")
        .cogroup(cands.groupBy("qb", "cb"))
        .applyInPandas(lambda q, c: _top_k_kernel(k)(q, c), OUT_SCHEMA)
    )
    return _final_top_k(partial, k)


def _probe_clusters(placed: DataFrame, probes: DataFrame, block_size: int, k: int) -> DataFrame:
    """The ``k`` best candidates of each query in each ``cluster`` that ``probes`` names."""
    sizes = placed.groupBy(F.col("home").alias("cluster")).agg(F.count(F.lit(1)).alias("n"))
    subs = sizes.select("cluster", F.greatest(F.lit(1), F.ceil(F.col("n") / F.lit(block_size))).cast("int").alias("n_sub"))
    cands = placed.join(F.broadcast(subs), placed.home == subs.cluster).select(
        F.col("item").alias("c_item"), F.col("key").alias("c_key"), F.col("vec").alias("c_vec"), "cluster",
        F.pmod(F.xxhash64("item"), F.col("n_sub")).cast("int").alias("sub"),
    )
    # Queries of a cluster are split like its items, so that no task holds more than a block of either.
    askers = probes.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_size)).cast("int").alias("n_part"))
    grid = subs.join(askers, "cluster")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    queries = probes.join(F.broadcast(grid), "cluster").select(
        "item", "key", "vec", "cluster", F.pmod(F.xxhash64("item"), F.col("n_part")).cast("int").alias("part"),
        every("n_sub").alias("sub"))
    cands = cands.join(F.broadcast(grid.select("cluster", "n_part")), "cluster").select(
        "c_item", "c_key", "c_vec", "cluster", "sub", every("n_part").alias("part"))
    return (
        queries.groupBy("cluster", "sub", "part")
        .cogroup(cands.groupBy("cluster", "sub", "part"))
        .applyInPandas(lambda q, c: _top_k_kernel(k)(q, c), OUT_SCHEMA)
    )


def clustered_top_k(items: DataFrame, id_col: str, key_col: str, vec_col: str, k: int = 10,
                    n_clusters: int = 0, n_probe: int = 16, block_size: int = 2048, seed: int = 11) -> DataFrame:
    """The same rows as :func:`exact_top_k`, found without comparing distant clusters."""
    spark = items.sparkSession
    vectors = _unit_items(items, id_col, key_col, vec_col)
    n_items = vectors.count()
    if not n_items:
        return exact_top_k(items, id_col, key_col, vec_col, k, block_size, n_items=0)
    clusters = n_clusters or max(1, int(math.sqrt(n_items)))
    clusters = min(clusters, n_items)
    probe = min(clusters, n_probe)
    model = KMeans(k=clusters, seed=seed, maxIter=10, featuresCol="features", predictionCol="cluster").fit(
        vectors.select(array_to_vector("vec").alias("features"))
    )
    centers = np.stack(model.clusterCenters())
    centers = centers / np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-12)
    bc = spark.sparkContext.broadcast(centers)

    def angles(rows: pd.Series) -> np.ndarray:
        return np.arccos(np.clip(np.stack(rows.to_numpy()) @ bc.value.T, -1.0, 1.0))

    def nearest(batches):
        for pdf in batches:
            if len(pdf):
                away = angles(pdf["vec"])
                top = np.argsort(away, axis=1, kind="stable")
                yield pdf.assign(home=top[:, 0].astype(np.int32), away=away.min(axis=1), probes=list(top[:, :probe].astype(np.int32)))

    placed = cut_lineage(
        vectors.mapInPandas(nearest, "item string, key string, vec array<double>, home int, away double, probes array<int>"))
    found = cut_lineage(_probe_clusters(placed, placed.select("item", "key", "vec", F.explode("probes").alias("cluster")),
                                        block_size, k))
    if probe == len(centers):
        return _final_top_k(found, k)
    # One number per cluster, like the centres.
    radii = np.full(len(centers), -np.inf)
    for row in placed.groupBy("home").agg(F.max("away").alias("radius")).collect():
        radii[row["home"]] = row["radius"]
    worst = _final_top_k(found, k).groupBy("item").agg(
        F.when(F.count(F.lit(1)) == k, F.min("similarity")).otherwise(F.lit(-2.0)).alias("worst"))

    def others(batches):
        for pdf in batches:
            if len(pdf):
                # No member of a cluster is nearer than its centre's angle less its radius.
                bound = np.cos(np.maximum(angles(pdf["vec"]) - radii, 0.0).clip(max=np.pi))
                open_clusters = (bound >= pdf["worst"].to_numpy()[:, None] - 10.0 ** -TIE_DIGITS) & np.isfinite(radii)
                np.put_along_axis(open_clusters, np.stack(pdf["probes"].to_numpy()).astype(np.int64), False, axis=1)
                yield pdf[["item", "key", "vec"]].assign(clusters=[np.flatnonzero(row).astype(np.int32) for row in open_clusters])

    asked = placed.join(worst, "item", "left").withColumn("worst", F.coalesce("worst", F.lit(-2.0)))
    more = cut_lineage(asked.select("item", "key", "vec", "probes", "worst").mapInPandas(
        others, "item string, key string, vec array<double>, clusters array<int>"))
    probes = more.select("item", "key", "vec", F.explode("clusters").alias("cluster"))
    return _final_top_k(found.unionByName(_probe_clusters(placed, probes, block_size, k)), k)
