"""Rank one held-out item per session among all items that the session doesn't have.

An item's score is the product of the session's vector and the item's. The rank
of the held-out item is one more than the number of items with a better score,
so scores are only compared and counted, block of items by block: nothing is
sorted, and no task holds all items or emits a row per item.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.config import VaeParams
from itinera.models.vae.blocks import groups_of, meet
from itinera.models.vae.kernels import sigmoid
from itinera.operators.joins import join_dimension

SCORE_DIGITS = 6


def unit(vector: Column) -> Column:
    """The vector at length 1; null for a zero vector."""
    length = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))
    # The outer function names the length, or Spark would compute it again for every value.
    return F.transform(F.array(length), lambda n: F.when(n > 0, F.transform(vector, lambda x: x / n)))[0]


def summed_vectors(sessions: DataFrame, items: DataFrame, n_items: int) -> DataFrame:
    """``session`` and unit ``vector``: the sum over its ``indices``, repeats counted, of the ``items``' vectors.

    Sessions without a vector, or whose vectors add up to zero, have no row.
    """
    counted = sessions.select("session", F.explode("indices").alias("tour_index")).groupBy("session", "tour_index").count()
    found = join_dimension(counted, items, "tour_index", n_rows=n_items)
    weighted = F.transform("vector", lambda x: x * F.col("count"))
    sums = found.groupBy("session").agg(Summarizer.sum(array_to_vector(weighted)).alias("total"))
    return sums.select("session", unit(vector_to_array("total")).alias("vector")).filter("vector is not null")


def rank_targets(sessions: DataFrame, vectors: DataFrame, items: DataFrame, n_items: int, n_sessions: int, params: VaeParams,
                 probabilities: bool = False) -> DataFrame:
    """``session`` and ``rank`` of each session's ``target`` among the items outside its ``seen`` indices.

    ``vectors`` has a ``vector`` per ``session``, ``items`` one per ``tour_index``. Scores, or
    their logistic values if ``probabilities``, are compared to six decimals; ties go to
    the smaller index. Sessions without a vector, and targets without one, have no rank.
    """
    size = params.block_slots
    target = items.select(F.col("tour_index").alias("target"), F.col("vector").alias("target_vector"))
    asked = join_dimension(sessions.select("session", "target", "seen").join(vectors, "session"), target, "target", n_rows=n_items)
    blocks = F.explode(F.sequence(F.lit(0), F.lit(n_items // size)))
    asked = asked.withColumn("block", blocks)
    stored = items.withColumn("block", F.floor(F.col("tour_index") / size).cast("int"))

    def rounded(scores: np.ndarray) -> np.ndarray:
        return np.round(sigmoid(scores) if probabilities else scores, SCORE_DIGITS)

    def count(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty:
            return pd.DataFrame()
        if right.empty:
            return pd.DataFrame({"session": left["session"], "better": 0})
        right = right.sort_values("tour_index")
        index, matrix = right["tour_index"].to_numpy(), np.stack(right["vector"].to_numpy())
        better = []
        step = max(1, params.max_block_cells // len(index))
        for first in range(0, len(left), step):
            part = left[first:first + step]
            own = np.stack(part["vector"].to_numpy())
            limit = rounded((own * np.stack(part["target_vector"].to_numpy())).sum(axis=1))[:, None]
            scores = rounded(own @ matrix.T)
            ahead = (scores > limit) | ((scores == limit) & (index < part["target"].to_numpy()[:, None]))
            for row, seen, aim in zip(ahead, part["seen"], part["target"]):
                row[np.isin(index, [*seen, aim])] = False
            better.append(ahead.sum(axis=1))
        return pd.DataFrame({"session": left["session"], "better": np.concatenate(better)})

    counts = meet(asked, stored, groups_of(n_sessions, params, min(size, n_items)), ["session"], count, "session string, better long")
    return counts.groupBy("session").agg((F.sum("better") + 1).alias("rank"))
