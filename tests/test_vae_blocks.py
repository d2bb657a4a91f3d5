"""Scoring with the weights in tables, several blocks of slots and groups of sessions, against the NumPy kernels."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from itinera.config import VaeParams
from itinera.models.vae import blocks, kernels
from itinera.models.vae.layers import init_weights, weights_from_table
from itinera.models.vae.scoring import with_modes

N = 11
SESSIONS = [("web", "en", "v1", "s1", [1, 3, 10]), ("web", None, None, "s2", [2, 4, 5]), (None, None, None, None, [7]),
            ("ios", "de", "v2", "s3", []), ("ios", "de", "v2", "s4", [1, 2, 3, 4, 5, 6, 7, 8, 9, 10])]


@pytest.mark.parametrize(("block_slots", "group_sessions"), [(4, 2), (1, 100), (100, 3)])
def test_blocks_give_the_results_of_whole_layers(spark, block_slots, group_sessions):
    params = VaeParams(content_dim=5, item_dim=4, hidden_dim=6, latent_dim=3, block_slots=block_slots,
                       group_sessions=group_sessions, max_block_cells=20)
    table = init_weights(spark, N, params)
    weights = weights_from_table(table, 10**8)
    values = np.random.default_rng(4).normal(size=N)
    scores = spark.createDataFrame(list(enumerate(values.tolist())), "item_index int, score double")
    sessions = spark.createDataFrame(SESSIONS, "platform string, locale_code string, visitor_id string, session_id string, "
                                               "item_indices array<int>")
    got = blocks.score_sessions(with_modes(sessions, ["per_item", "first_item"]), table, scores, N,
                                ["latent", "reconstruct", "loss", "top_k"], params, top_k=4, unseen_only=True).collect()
    assert len(got) == 2 * len(SESSIONS)
    for r in got:
        batch = kernels.Batch.of([next(s[4] for s in SESSIONS if s[3] == r.session_id)])
        fw = kernels.encode(weights, batch, values, r.content_mode)
        p = kernels.sigmoid(kernels.decode_logits(weights, fw.z)[1])
        np.testing.assert_allclose(r.mu, fw.mu[0], rtol=1e-9)
        np.testing.assert_allclose(r.logvar, fw.logvar[0], rtol=1e-9)
        assert r.predicted_indices == np.flatnonzero(np.round(p[0], 6) >= 0.5).tolist()
        assert r.actual_indices == batch.flat.tolist()
        loss = kernels.bce(p, batch.dense(slice(0, 1), N))[0]
        assert (r.bce, r.loss) == (pytest.approx(loss), pytest.approx(loss + kernels.kld(fw.mu, fw.logvar)[0]))
        ranked = sorted((-round(p[0, i], 6), i) for i in range(1, N) if i not in batch.flat)[:4]
        assert r.top_indices == [i for _, i in ranked] and r.top_p == pytest.approx([-p for p, _ in ranked])


def test_no_sessions_give_no_rows(spark):
    params = VaeParams(content_dim=5, item_dim=4, hidden_dim=6, latent_dim=3)
    sessions = spark.createDataFrame([], "platform string, locale_code string, visitor_id string, session_id string, "
                                         "content_mode string, item_indices array<int>")
    scores = spark.range(N).select(F.col("id").cast("int").alias("item_index"), F.lit(0.5).alias("score"))
    for outputs in (["latent"], ["loss", "top_k"]):
        assert blocks.score_sessions(sessions, init_weights(spark, N, params), scores, N, outputs, params).count() == 0


def test_sessions_decoded_together_fit_in_memory(spark, monkeypatch):
    """A wide catalogue means fewer sessions in a task, not more memory."""
    params = VaeParams(content_dim=5, item_dim=4, hidden_dim=6, latent_dim=3, max_block_cells=1000)
    made, meet = [], blocks.meet
    monkeypatch.setattr(blocks, "meet", lambda sessions, weights, groups, *rest: made.append(groups) or meet(sessions, weights, groups, *rest))
    sessions = spark.range(400).select(F.col("id").cast("string").alias("session"), F.lit("per_item").alias("content_mode"),
                                       F.array(F.lit(1), F.lit(7)).alias("item_indices"))
    n = 200
    scores = spark.range(n).select(F.col("id").cast("int").alias("item_index"), F.lit(0.5).alias("score"))
    found = blocks.score_sessions(sessions, init_weights(spark, n, params), scores, n, ["reconstruct"], params, ["session"])
    assert found.count() == 400
    assert 400 * n / made[-1] <= 4 * params.max_block_cells
