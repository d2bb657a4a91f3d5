"""Fit saved VAE weights to a new vocabulary, so that training can go on from them.

Only two layers know the tours: the encoder has an input per slot and the output
layer a row per slot. A tour found in both vocabularies keeps its values, wherever
its slot is now; a new tour starts from the initial values. All other layers stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.config import VaeParams
from itinera.models.vae.layers import init_weights

ENCODER, OUTPUT = 3, 7


def carry_over_weights(weights: DataFrame, old_vocabulary: DataFrame, new_vocabulary: DataFrame, n: int,
                       params: VaeParams) -> DataFrame:
    """The weights table for the ``n`` slots of ``new_vocabulary`` (its tours and slot 0).

    The largest value handled at once is one integer per slot, a fraction of one
    encoder row.
    """
    old = old_vocabulary.select("tour_token", F.col("tour_index").alias("old_slot"))
    tours = new_vocabulary.join(old, "tour_token", "left").select(F.col("tour_index").alias("row"), "old_slot")
    slots = tours.union(weights.sparkSession.range(1).select(F.lit(0), F.lit(0)))
    initial = init_weights(weights.sparkSession, n, params)

    saved = weights.filter(F.col("layer") == OUTPUT).select(
        F.col("row").alias("old_slot"), F.col("weights").alias("saved_weights"), F.col("bias").alias("saved_bias"))
    output = initial.filter(F.col("layer") == OUTPUT).join(slots, "row").join(saved, "old_slot", "left").select(
        "layer", "row", F.coalesce("saved_weights", "weights").alias("weights"), F.coalesce("saved_bias", "bias").alias("bias"))

    old_slots = slots.agg(F.array_sort(F.collect_list(F.struct("row", "old_slot"))).alias("slots")).select(
        F.lit(ENCODER).alias("layer"), F.col("slots.old_slot").alias("old_slots"))
    fresh = initial.filter(F.col("layer") == ENCODER).select("row", F.col("weights").alias("fresh"))
    encoder = weights.filter(F.col("layer") == ENCODER).join(fresh, "row").join(old_slots, "layer").select(
        "layer", "row",
        F.transform("old_slots", lambda old_slot, slot: F.coalesce(F.get("weights", old_slot), F.get("fresh", slot))).alias("weights"),
        "bias")
    return weights.filter(~F.col("layer").isin(ENCODER, OUTPUT)).unionByName(encoder).unionByName(output)
