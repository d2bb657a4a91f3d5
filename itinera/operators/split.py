"""Train/test split in which the two sides share no visitor and no tour.

Each visitor and each tour is put on the test side by a seeded hash of its id:
the same id always lands on the same side for the same seed, visitors and tours
are drawn independently, and about ``test_ratio`` of each go to test. A click is
train when its visitor and tour are both train, test when both are test, and
discarded otherwise; clicks without a visitor are discarded.

Because the side is a function of the row's own columns, the split is one
projection: no distinct key sets, no joins and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIDES = ("train", "test", "discarded")
_UNIT = 1 << 53


def test_side(key: Column, kind: str, seed: int, test_ratio: float) -> Column:
    """True when the key is drawn for the test side."""
    draw = F.pmod(F.xxhash64(F.lit(seed), F.lit(kind), key.cast("string")), F.lit(_UNIT)) / F.lit(float(_UNIT))
    return draw < F.lit(test_ratio)


def side_column(test_ratio: float, seed: int, visitor: str = "visitor_id", tour: str = "tour_id") -> Column:
    v_test = test_side(F.col(visitor), "visitor", seed, test_ratio)
    t_test = test_side(F.col(tour), "tour", seed, test_ratio)
    return (
        F.when(F.col(visitor).isNull() | F.col(tour).isNull(), F.lit("discarded"))
        .when(v_test & t_test, F.lit("test"))
        .when(~v_test & ~t_test, F.lit("train"))
        .otherwise(F.lit("discarded"))
    )


def split_clicks(clicks: DataFrame, test_ratio: float, seed: int) -> DataFrame:
    """Every click with its ``side``."""
    return clicks.withColumn("side", side_column(test_ratio, seed))


def split_report(sided: DataFrame) -> DataFrame:
    """Clicks, distinct visitors and distinct tours per side; empty sides report zeros."""
    spark = sided.sparkSession
    counts = sided.groupBy("side").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_clicks"),
        F.count_distinct("visitor_id").cast("bigint").alias("n_visitors"),
        F.count_distinct("tour_id").cast("bigint").alias("n_tours"),
    )
    sides = spark.createDataFrame([(s,) for s in SIDES], "side string")
    return sides.join(F.broadcast(counts), "side", "left").select(
        "side", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_clicks", "n_visitors", "n_tours")]
    )
