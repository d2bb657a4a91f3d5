"""Narratives as vocabulary indices: ordered sequences and multi-hot sets.

Tokens are exploded with their position, looked up in the vocabulary by a join
(the vocabulary is broadcast when provably small, otherwise shuffled), and
regrouped per session in position order. Nothing is collected to the driver.
An unknown token either fails the job (``on_unknown="error"``) or is left out
and counted (``"drop"``), which is how location tokens of mixed narratives are
handled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.config import SESSION_KEY
from itinera.operators.joins import join_dimension, materialise


def encode_narratives(narratives: DataFrame, vocabulary: DataFrame, on_unknown: str = "error",
                      keys: Sequence[str] = SESSION_KEY, n_vocabulary: int | None = None) -> DataFrame:
    """Session key, ``indices`` in narrative order with repeats, and ``n_dropped``.

    Pass ``n_vocabulary`` when ``vocabulary`` is already a materialised table of
    that many rows; otherwise it is materialised and counted here.
    """
    if on_unknown not in ("error", "drop"):
        raise ValueError("on_unknown must be 'error' or 'drop'")
    keys = list(keys)
    exploded = narratives.select(*keys, F.posexplode_outer("narrative").alias("_pos", "tour_token"))
    if n_vocabulary is None:
        vocab, n = materialise(vocabulary.select("tour_token", "tour_index"))
    else:
        vocab, n = vocabulary.select("tour_token", "tour_index"), n_vocabulary
    joined = join_dimension(exploded, vocab, "tour_token", "left", n_rows=n)
    unknown = F.col("tour_token").isNotNull() & F.col("tour_index").isNull()
    if on_unknown == "error":
        index = F.when(unknown, F.raise_error(F.concat(F.lit("token not in the vocabulary: "), F.col("tour_token")))) \
            .otherwise(F.col("tour_index"))
    else:
        index = F.col("tour_index")
    grouped = joined.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.when(index.isNotNull(), F.struct(F.col("_pos"), index.alias("i"))))).alias("_s"),
        F.count_if(unknown).cast("int").alias("n_dropped"),
    )
    return grouped.select(*keys, F.transform("_s", lambda x: x["i"]).cast("array<int>").alias("indices"), "n_dropped")


def multi_hot(encoded: DataFrame, vocabulary_size: int, keys: Sequence[str] = SESSION_KEY) -> DataFrame:
    """Sorted distinct indices and the model width V+1; slot 0 is never set."""
    return encoded.select(
        *keys,
        F.array_sort(F.array_distinct("indices")).alias("item_indices"),
        F.lit(vocabulary_size + 1).cast("int").alias("width"),
    )


def dense_multi_hot(hot: DataFrame, width: int, keys: Sequence[str] = SESSION_KEY) -> DataFrame:
    """The multi-hot set as a dense ML vector of ``width`` values, for estimators that need one.

    This is N values per session; keep ``item_indices`` for anything large.
    """
    slots = F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                        lambda i: F.when(F.array_contains("item_indices", i), F.lit(1.0)).otherwise(F.lit(0.0)))
    return hot.select(*keys, array_to_vector(slots).alias("features"))


def decode_indices(encoded: DataFrame, vocabulary: DataFrame, keys: Sequence[str] = SESSION_KEY) -> DataFrame:
    """Inverse of :func:`encode_narratives`: indices back to tokens, in order."""
    keys = list(keys)
    exploded = encoded.select(*keys, F.posexplode_outer("indices").alias("_pos", "tour_index"))
    vocab, n = materialise(vocabulary.select("tour_token", "tour_index"))
    joined = join_dimension(exploded, vocab, "tour_index", "left", n_rows=n)
    grouped = joined.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.when(F.col("_pos").isNotNull(), F.struct("_pos", "tour_token")))).alias("_s")
    )
    return grouped.select(*keys, F.transform("_s", lambda x: x["tour_token"]).alias("narrative"))
