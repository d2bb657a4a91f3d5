"""Tours that are viewed in the same sessions.

Each session gives the sorted set of its tours, and each two tours of the set
count once, smaller id first. The pairs of a session are made row by row and
added up before the shuffle, so a popular tour arrives as one count per partner
and task. The work grows with the square of a session's own tours, never with a
tour's sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itinera.config import SESSION_KEY


def viewed_together(clicks: DataFrame, k: int = 10) -> DataFrame:
    """``tour_id``, ``rank``, ``neighbour_id`` and ``n_sessions``: the ``k`` tours sharing most sessions with each tour.

    Clicks without a session id belong to no session. Ties go to the smaller neighbour id.
    """
    sessions = (
        clicks.filter(F.col("session_id").isNotNull()).groupBy(*SESSION_KEY)
        .agg(F.array_sort(F.collect_set("tour_id")).alias("tours")).filter(F.size("tours") > 1))
    pairs = (
        sessions.select("tours", F.posexplode("tours").alias("at", "a"))
        .select("a", F.explode(F.slice("tours", F.col("at") + 2, F.size("tours"))).alias("b")))
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_sessions"))
    both = F.array(F.struct(F.col("a").alias("tour_id"), F.col("b").alias("neighbour_id")),
                   F.struct(F.col("b").alias("tour_id"), F.col("a").alias("neighbour_id")))
    order = Window.partitionBy("tour_id").orderBy(F.desc("n_sessions"), "neighbour_id")
    return (
        counts.select(F.inline(both), "n_sessions")
        .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        .select("tour_id", "rank", "neighbour_id", "n_sessions"))
