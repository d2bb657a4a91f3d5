"""Connected components of a graph given as a table of edges.

Alternates two steps until nothing changes: every node hands its larger
neighbours over to the smallest node it knows, then its smaller ones. Each step
is one aggregation and one join, so neither the graph nor a component is ever
held in one place, and the number of rounds grows with the logarithm of the
longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.session import cut_lineage


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """Pairs (``u``, ``v``) with ``m``, the smallest of ``u`` and its neighbours."""
    smallest = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    # Dealt anew, so that the join reads two plain shuffles: only then can Spark split the rows of a hub.
    return pairs.join(smallest.repartition("u"), "u")


def component_roots(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node but the roots.

    ``edges`` has two columns of one integer type; direction, repeats and loops don't matter.
    """
    a, b = edges.columns
    stars = edges.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    before = None
    while True:
        both = stars.union(stars.select("v", "u"))
        stars = _with_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smaller = _with_smallest(stars)
        stars = cut_lineage(
            smaller.filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(smaller.select("u", F.col("m").alias("v"))).distinct())
        now = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before or not now[0]:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
