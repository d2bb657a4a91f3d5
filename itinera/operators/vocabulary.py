"""The tour vocabulary: popular tours numbered 1..V in ascending tour id.

Index 0 is reserved (the model's empty slot), so indices run from 1. The order
is numeric, so ``t7`` precedes ``t10000123``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.functions.tokens import tour_token
from itinera.operators.indexing import dense_index


def build_vocabulary(popular: DataFrame) -> DataFrame:
    """``popular`` holds the popular tours (one row per ``tour_id``) or their clicks."""
    tours = popular.select("tour_id").distinct()
    numbered = dense_index(tours, "tour_id", "tour_index", start=1)
    return numbered.select(tour_token("tour_id").alias("tour_token"), F.col("tour_index").cast("int"))
