"""Content vector cleaning and validation on made-up rows."""

from __future__ import annotations

import datetime as dt

from itinera.operators.content import clean_content, validate_content
from itinera.schemas import CONTENT_SCHEMA

T1, T2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
ROWS = [
    (1, [1.0, 0.0], "enc-v3", T1),
    (1, [0.5, 0.5], "enc-v4", T2),  # a later recomputation wins
    (2, [1.0, 1.0], "enc-v3", T1),
    (2, [1.0, 1.0], "enc-v3", T1),  # an exact copy is no conflict
    (3, [1.0, 0.0], "enc-v3", T1),
    (3, [0.0, 1.0], "enc-v4", T1),  # two vectors at the latest time: no vector
    (4, None, "enc-v3", T1),
    (5, [1.0], "enc-v3", T1),
    (6, [1.0, None], "enc-v3", T1),
    (6, [1.0, None], "enc-v3", T1),
    (7, [0.0, 2.0], "enc-v3", T1),
    (7, [], "enc-v4", T2),  # a newer but unusable row does not hide the usable one
]


def test_clean_keeps_latest_unambiguous(spark):
    df = spark.createDataFrame(ROWS, CONTENT_SCHEMA)
    got = {r["tour_id"]: (r["description_embeddings"], r["model_version"]) for r in clean_content(df, 2).collect()}
    assert got == {1: ([0.5, 0.5], "enc-v4"), 2: ([1.0, 1.0], "enc-v3"), 7: ([0.0, 2.0], "enc-v3")}


def test_validate_lists_every_bad_row(spark):
    df = spark.createDataFrame(ROWS, CONTENT_SCHEMA)
    got = sorted((r["tour_id"], r["reason"]) for r in validate_content(df, 2).collect())
    assert got == [(3, "conflicting_vectors"), (4, "null_vector"), (5, "wrong_dimension"), (6, "null_value"),
                   (6, "null_value"), (7, "wrong_dimension")]


def test_session_vectors_same_with_and_without_broadcast(spark):
    import numpy as np

    from conftest import sf_dir
    from itinera.config import ContentParams
    from itinera.operators.content import session_content_vectors
    from itinera.plans import jobs

    d = sf_dir("sf0.1")
    narratives = jobs.compute_narratives(spark, d)
    content = clean_content(spark.read.parquet(f"{d}/tour_content_embeddings.parquet"), ContentParams().dimension)
    small = {tuple(r[:4]): r["vector"] for r in session_content_vectors(narratives, content, 768).collect()}
    large = {tuple(r[:4]): r["vector"] for r in session_content_vectors(narratives, content, 768, 0).collect()}
    assert small.keys() == large.keys() and small
    for k in small:
        np.testing.assert_allclose(small[k], large[k], rtol=1e-9, atol=1e-12)
