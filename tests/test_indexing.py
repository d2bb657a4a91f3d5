"""Dense numbering across partitions equals a brute-force rank."""

from __future__ import annotations

import random

from itinera.operators.indexing import dense_index


def test_dense_index_matches_rank(spark):
    rng = random.Random(5)
    ids = rng.sample(range(-10_000, 10_000_000), 3000)
    df = spark.createDataFrame([(i,) for i in ids], "tour_id bigint").repartition(13)
    got = {r["tour_id"]: r["idx"] for r in dense_index(df, "tour_id", "idx", start=1).collect()}
    want = {v: i + 1 for i, v in enumerate(sorted(ids))}
    assert got == want


def test_dense_index_empty(spark):
    df = spark.createDataFrame([], "tour_id bigint")
    assert dense_index(df, "tour_id", "idx").count() == 0
