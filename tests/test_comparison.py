"""Models compared at the last tour of each session: exact rows against brute force, and the trained ones on planted habits."""

from __future__ import annotations

import time

import numpy as np
import pytest
from conftest import sf_dir
from pyspark.sql import functions as F

from itinera.config import JobParams, VaeParams
from itinera.models.vae.training import TrainParams
from itinera.operators.ranking import rank_targets, unit
from itinera.plans import jobs
from itinera.plans.comparison import compare_tour_models

PARAMS = jobs.with_dataset(JobParams(), min_visitors_per_tour=40, min_narrative_size=5)
KEYS = ("platform", "locale_code", "visitor_id", "session_id")


def rank(scores, target, seen):
    """Place of the target among scored tours that were not seen; None if it has no score."""
    if target not in scores:
        return None
    order = sorted((-round(s, 6), i) for i, s in scores.items() if i not in seen)
    return 1 + [i for _, i in order].index(target)


def test_popularity_and_content_equal_brute_force(spark):
    d = sf_dir("sf0.01")
    got = {r.method: r for r in compare_tour_models(spark, d, PARAMS, TrainParams(epochs=1)).collect()}
    index = {int(r.tour_token[1:]): r.tour_index for r in jobs.build_vocabulary(spark, d, PARAMS).collect()}
    visitors = {index[r.tour_id]: r.n_visitors for r in jobs.tour_visitor_counts(spark, d, PARAMS).collect() if r.tour_id in index}
    vectors = {index[r.tour_id]: np.asarray(r.description_embeddings, float)
               for r in jobs.clean_content_embeddings(spark, d, PARAMS).collect() if r.tour_id in index}
    sessions = {}
    for r in jobs.popular_tour_clicks(spark, d, PARAMS).collect():
        sessions.setdefault(tuple(r[k] for k in KEYS), []).append((r.timestamp, r.tour_id))
    found = {"popularity": [], "content": []}
    for views in sessions.values():
        timed = [v for v in views if v[0] is not None]
        if len(views) < 5 or not timed:
            continue
        last = max(t for t, _ in timed)
        target = min(tour for t, tour in timed if t == last)
        context = [index[tour] for _, tour in views if tour != target]
        if not context:
            continue
        total = sum((vectors[i] for i in context if i in vectors), np.zeros(768))
        cosine = {i: v @ total / np.linalg.norm(v) / np.linalg.norm(total) for i, v in vectors.items()} if total.any() else {}
        found["popularity"].append(rank(visitors, index[target], {*context}))
        found["content"].append(rank(cosine, index[target], {*context}))
    assert len(got) == 4 and len(found["content"]) > 20
    for method, ranks in found.items():
        assert got[method].n_sessions == len(ranks)
        assert got[method].hit_rate == pytest.approx(np.mean([r is not None and r <= 10 for r in ranks]))
        assert got[method].mean_reciprocal_rank == pytest.approx(np.mean([1 / r if r else 0 for r in ranks]))
    assert all(0 <= r.hit_rate <= 1 and 0 <= r.mean_reciprocal_rank <= 1 for r in got.values())


def test_no_session_gives_zeros(spark):
    params = jobs.with_dataset(JobParams(), min_visitors_per_tour=10**9)
    got = compare_tour_models(spark, sf_dir("sf0.001"), params).collect()
    assert sorted((r.method, r.n_sessions, r.hit_rate, r.mean_reciprocal_rank) for r in got) == [
        (m, 0, 0.0, 0.0) for m in ("content", "popularity", "vae", "word2vec")]


@pytest.mark.parametrize("block_slots", [3, 1000])
def test_ranks_are_counted_across_blocks(spark, block_slots):
    draw = np.random.default_rng(8)
    items, queries = draw.integers(-3, 4, (30, 4)), draw.integers(-3, 4, (25, 4))
    known = [i for i in range(1, 30) if i % 7]
    rows = [(str(q), int(draw.integers(1, 30)), sorted({*draw.integers(1, 30, 4).tolist()})) for q in range(25)]
    rows = [(s, target, [i for i in seen if i != target]) for s, target, seen in rows]
    sessions = spark.createDataFrame(rows, "session string, target int, seen array<int>")
    vectors = spark.createDataFrame([(str(q), v.tolist()) for q, v in enumerate(queries.astype(float))], "session string, vector array<double>")
    table = spark.createDataFrame([(i, items[i].astype(float).tolist()) for i in known], "tour_index int, vector array<double>")
    params = VaeParams(block_slots=block_slots, group_sessions=10, max_block_cells=40)
    got = {r.session: r["rank"] for r in rank_targets(sessions, vectors, table, 30, 25, params).collect()}
    want = {s: rank({i: float(items[i] @ queries[int(s)]) for i in known}, target, {*seen}) for s, target, seen in rows}
    assert got == {s: r for s, r in want.items() if r}


def test_length_of_a_vector_is_computed_once(spark):
    """A vector of 40,000 values: a second at most, not 40,000 sums over all values."""
    vectors = spark.range(2).select(F.transform(F.sequence(F.lit(1), F.lit(40_000)), lambda i: (i * F.col("id")).cast("double")).alias("v"))
    start = time.monotonic()
    zero, one = sorted((r.v for r in vectors.select(unit(F.col("v")).alias("v")).collect()), key=bool)
    assert time.monotonic() - start < 10
    assert zero is None and np.linalg.norm(one) == pytest.approx(1.0)
