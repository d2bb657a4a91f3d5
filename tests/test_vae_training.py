"""Spark-side VAE training on planted clusters: the loss falls and gradients do not depend on partitioning."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from itinera.config import VaeParams
from itinera.models.vae import kernels
from itinera.models.vae.layers import init_weights, weights_from_table
from itinera.models.vae.training import TrainParams, loss_history, train, train_epoch
from itinera.schemas import WEIGHTS_SCHEMA

PARAMS = VaeParams(content_dim=4, item_dim=3, hidden_dim=16, latent_dim=4, learning_rate=0.01)
N = 41  # 4 clusters of 10 made-up tours, plus slot 0


def sessions(spark, n=400, seed=2):
    rng = np.random.default_rng(seed)
    rows = []
    for s in range(n):
        c = rng.integers(0, 4)
        picks = sorted({int(1 + c * 10 + i) for i in rng.integers(0, 10, 6)})
        rows.append(("web", "en-US", f"v{s}", f"s{s}", picks))
    return spark.createDataFrame(rows, "platform string, locale_code string, visitor_id string, session_id string, "
                                       "item_indices array<int>")


def matrix(spark):
    rows = [(0, [0.0] * 4)] + [(i, [1.0 if (i - 1) // 10 == c else 0.0 for c in range(4)]) for i in range(1, N)]
    return spark.createDataFrame(rows, "item_index int, embedding array<float>")


def test_training_lowers_loss_and_keeps_content(spark):
    weights = weights_from_table(init_weights(spark, N, PARAMS), 10**9)
    m = matrix(spark)
    before = sorted(map(tuple, m.collect()))
    result = train(spark, sessions(spark), m, weights, PARAMS, TrainParams(epochs=6, batch_size=100))
    losses = [r.mean_loss for r in result.history]
    assert len(losses) == 6 and losses[-1] < losses[0]
    assert sorted(map(tuple, m.collect())) == before
    assert result.weights.W[3].shape == (16, N)


def test_early_stopping_validates_each_epoch(spark):
    weights = weights_from_table(init_weights(spark, N, PARAMS), 10**9)
    result = train(spark, sessions(spark), matrix(spark), weights, PARAMS,
                   TrainParams(epochs=4, batch_size=200, patience=2),
                   validation=sessions(spark, 50, seed=9))
    assert 1 <= len(result.history) <= 4
    assert sum(r.saved for r in result.history) == min(2, len(result.history))
    assert set(result.saved) == {r.epoch for r in result.history if r.saved}


def prepared(spark, n):
    return sessions(spark, n).select("item_indices", F.xxhash64("session_id").alias("_noise"))


def one_epoch(spark, data, n, per_task, batch_size=20):
    weights = weights_from_table(init_weights(spark, N, PARAMS), 10**9)
    state = kernels.AdamState.zeros(weights)
    e = np.array([r["embedding"] for r in sorted(matrix(spark).collect())], dtype=np.float32)
    settings = TrainParams(batch_size=batch_size, sessions_per_task=per_task)
    figures = train_epoch(spark, data, n, weights, state, spark.sparkContext.broadcast(e), PARAMS, settings, 1)
    return weights, state, e, figures


def test_one_task_takes_the_steps_of_a_plain_loop(spark):
    weights, state, e, figures = one_epoch(spark, prepared(spark, 50).repartition(7), 50, 1000)
    plain = weights_from_table(init_weights(spark, N, PARAMS), 10**9)
    moments, losses = kernels.AdamState.zeros(plain), []
    rows = prepared(spark, 50).orderBy(F.xxhash64(F.lit(7), F.lit(1), "_noise")).toPandas()
    for start in (0, 20, 40):
        part = rows[start:start + 20]
        scores = kernels.item_projection(plain, e.astype(np.float64))[1]
        eps = kernels.gaussian(part["_noise"].to_numpy().view(np.uint64) + np.uint64(1), PARAMS.latent_dim)
        grads, loss = kernels.gradients(plain, e.astype(np.float64), kernels.Batch.of(part["item_indices"].to_list()), scores,
                                        "per_item", eps, PARAMS.max_block_cells)
        kernels.adam_step(plain, grads, moments, PARAMS.learning_rate)
        losses.append(loss)
    assert figures == [(0, pytest.approx(sum(losses)), 3)] and state.step == 3
    for t in plain.W:
        np.testing.assert_allclose(weights.W[t], plain.W[t], rtol=1e-8, atol=1e-10)
        np.testing.assert_allclose(state.m[f"W{t}"], moments.m[f"W{t}"], rtol=1e-8, atol=1e-10)


def test_tasks_are_averaged_and_repeatable(spark):
    one = one_epoch(spark, prepared(spark, 400).repartition(3), 400, 100)
    again = one_epoch(spark, prepared(spark, 400).repartition(5), 400, 100)
    assert len(one[3]) == 4 and sum(n for _, _, n in one[3]) >= 20
    for t in one[0].W:
        np.testing.assert_allclose(one[0].W[t], again[0].W[t], rtol=1e-9, atol=1e-12)
    weights = weights_from_table(init_weights(spark, N, PARAMS), 10**9)
    result = train(spark, sessions(spark), matrix(spark), weights, PARAMS, TrainParams(epochs=6, batch_size=20, sessions_per_task=100))
    means = loss_history(spark, result).select("epoch", "epoch_mean_loss").distinct().orderBy("epoch").collect()
    assert [r.epoch_mean_loss for r in means] == pytest.approx([r.mean_loss for r in result.history])
    assert means[-1].epoch_mean_loss < means[0].epoch_mean_loss


def test_weights_table_round_trip(spark, scratch_dir):
    table = init_weights(spark, N, PARAMS)
    path = os.path.join(scratch_dir, "weights")
    table.write.parquet(path)
    back = spark.read.schema(WEIGHTS_SCHEMA).parquet(path)
    a, b = weights_from_table(table, 10**9), weights_from_table(back, 10**9)
    for t in a.W:
        assert np.array_equal(a.W[t], b.W[t]) and np.array_equal(a.b[t], b.b[t])


def test_session_embeddings_job_gives_one_latent_per_narrative(spark):
    from conftest import sf_dir
    from itinera.plans import jobs, vae_jobs

    d = sf_dir("sf0.1")
    emb = vae_jobs.vae_session_embeddings(spark, d, train_params=TrainParams(epochs=2))
    rows = emb.collect()
    assert len(rows) == jobs.compute_narratives(spark, d).count() > 0
    assert all(len(r["embedding"]) == 20 and all(np.isfinite(r["embedding"])) for r in rows)
