"""VAE kernels against a dense NumPy version, gradients against finite differences, and Spark scoring."""

from __future__ import annotations

import math

import numpy as np
import pytest

from itinera.config import VaeParams
from itinera.models.vae import kernels
from itinera.models.vae.layers import VaeWeights, init_weights, weights_from_table
from itinera.models.vae.scoring import precision_recall, score_sessions, with_modes
from itinera.models.vae.training import EarlyStopping, EpochRecord, best_epochs, best_epochs_table

SMALL = VaeParams(content_dim=6, item_dim=5, hidden_dim=7, latent_dim=3, max_block_cells=40)
SESSIONS = [[1, 2], [2, 5, 7], [3], [1, 4, 6, 7]]
N = 8


def random_weights(seed=0, n=N, p=SMALL) -> VaeWeights:
    rng = np.random.default_rng(seed)
    shapes = {1: (p.item_dim, p.content_dim), 2: (1, p.item_dim), 3: (p.hidden_dim, n), 4: (p.latent_dim, p.hidden_dim),
              5: (p.latent_dim, p.hidden_dim), 6: (p.hidden_dim, p.latent_dim), 7: (n, p.hidden_dim)}
    return VaeWeights({t: 0.4 * rng.normal(size=s) for t, s in shapes.items()},
                      {t: 0.1 * rng.normal(size=s[0]) for t, s in shapes.items()})


def content(seed=1, n=N, d=SMALL.content_dim):
    e = np.random.default_rng(seed).normal(size=(n, d))
    e[0] = 0.0
    return e


def dense_loss(w: VaeWeights, e, sessions, mode, eps):
    """Straightforward dense forward pass: the N x d lookup, both content layers, the full encoder."""
    total = 0.0
    for b, visited in enumerate(sessions):
        x = np.zeros(w.width)
        x[visited] = 1.0
        pick = (x * (min(visited) if mode == "first_item" else np.arange(w.width))).astype(int)
        u = (e[pick] @ w.W[1].T + w.b[1]) @ w.W[2][0] + w.b[2][0]
        h = np.maximum(w.W[3] @ u + w.b[3], 0)
        mu, lv = w.W[4] @ h + w.b[4], w.W[5] @ h + w.b[5]
        z = mu + eps[b] * np.exp(0.5 * lv)
        p = 1 / (1 + np.exp(-(w.W[7] @ np.maximum(w.W[6] @ z + w.b[6], 0) + w.b[7])))
        total += -np.sum(x * np.log(p) + (1 - x) * np.log(1 - p)) - 0.5 * np.sum(1 + lv - mu ** 2 - np.exp(lv))
    return total


@pytest.mark.parametrize("mode", ["per_item", "first_item"])
def test_sparse_encoder_matches_dense(mode):
    w, e = random_weights(), content()
    scores = kernels.item_projection(w, e)[1]
    batch = kernels.Batch.of(SESSIONS)
    eps = np.zeros((len(SESSIONS), SMALL.latent_dim))
    _, loss = kernels.gradients(w, e, batch, scores, mode, eps, SMALL.max_block_cells)
    assert loss == pytest.approx(dense_loss(w, e, SESSIONS, mode, eps), rel=1e-10)


@pytest.mark.parametrize("mode", ["per_item", "first_item"])
def test_gradients_match_finite_differences(mode):
    w, e = random_weights(3), content()
    eps = np.random.default_rng(9).normal(size=(len(SESSIONS), SMALL.latent_dim))
    batch = kernels.Batch.of(SESSIONS)
    grads, _ = kernels.gradients(w, e, batch, kernels.item_projection(w, e)[1], mode, eps, SMALL.max_block_cells)
    rng = np.random.default_rng(4)
    for name, g in grads.items():
        t = int(name[1:])
        target = w.W if name[0] == "W" else w.b
        for _ in range(3):
            idx = tuple(rng.integers(0, s) for s in target[t].shape)
            old = target[t][idx]
            target[t][idx] = old + 1e-6
            up = dense_loss(w, e, SESSIONS, mode, eps)
            target[t][idx] = old - 1e-6
            down = dense_loss(w, e, SESSIONS, mode, eps)
            target[t][idx] = old
            assert g[idx] == pytest.approx((up - down) / 2e-6, rel=1e-4, abs=1e-6), name


def test_gradients_add_over_splits():
    w, e = random_weights(5), content()
    eps = np.random.default_rng(2).normal(size=(len(SESSIONS), SMALL.latent_dim))
    s = kernels.item_projection(w, e)[1]
    whole, lw = kernels.gradients(w, e, kernels.Batch.of(SESSIONS), s, "per_item", eps, 40)
    a, la = kernels.gradients(w, e, kernels.Batch.of(SESSIONS[:1]), s, "per_item", eps[:1], 40)
    b, lb = kernels.gradients(w, e, kernels.Batch.of(SESSIONS[1:]), s, "per_item", eps[1:], 40)
    assert lw == pytest.approx(la + lb)
    for k in whole:
        np.testing.assert_allclose(whole[k], a[k] + b[k], rtol=1e-10, atol=1e-12)


def test_zero_weights_give_half_probabilities():
    p = VaeParams(content_dim=2, item_dim=3, hidden_dim=4, latent_dim=2)
    w = random_weights(0, n=4, p=p)
    for t in w.W:
        w.W[t][:] = 0
        w.b[t][:] = 0
    fw = kernels.encode(w, kernels.Batch.of([[1, 2, 2]]), np.zeros(4), "per_item")
    _, logits = kernels.decode_logits(w, fw.z)
    x = kernels.Batch.of([[1, 2]]).dense(slice(0, 1), 4)
    assert kernels.bce(kernels.sigmoid(logits), x)[0] == pytest.approx(4 * math.log(2))
    assert kernels.kld(fw.mu, fw.logvar)[0] == pytest.approx(0.0)


def test_noise_is_standard_normal():
    eps = kernels.gaussian(np.arange(5000, dtype=np.uint64), 20)
    assert abs(eps.mean()) < 0.02 and abs(eps.std() - 1) < 0.02


def test_adam_reduces_loss():
    w, e = random_weights(7), content()
    state = kernels.AdamState.zeros(w)
    eps = np.zeros((len(SESSIONS), SMALL.latent_dim))
    batch = kernels.Batch.of(SESSIONS)
    first = None
    for _ in range(60):
        g, loss = kernels.gradients(w, e, batch, kernels.item_projection(w, e)[1], "per_item", eps, 40)
        first = loss if first is None else first
        kernels.adam_step(w, g, state, 0.01)
    assert loss < first


def test_early_stopping_and_best_epochs():
    stopper = EarlyStopping(2)
    recalls = [0.1, 0.3, 0.3, 0.2, 0.9]
    stopped = next(i for i, r in enumerate(recalls, start=1) if stopper.should_stop(r))
    assert stopped == 4
    history = [EpochRecord(i, 0.0, recall=r) for i, r in enumerate(recalls[:4], start=1)]
    assert best_epochs(history, 2) == {2, 3}


def test_spark_scoring_matches_kernels(spark):
    n = 6
    weights = weights_from_table(init_weights(spark, n, SMALL), 10**8)
    assert weights.W[3].shape == (SMALL.hidden_dim, n) and weights.W[7].shape == (n, SMALL.hidden_dim)
    assert weights.W[3][1, 2] == pytest.approx(((31 + 34 + 21) % 23 - 11) / (20 * math.sqrt(n)))
    e = content(n=n)
    scores = kernels.item_projection(weights, e)[1]
    rows = [("web", "en", "v1", "s1", [1, 3]), ("web", None, None, "s2", [2, 4, 5])]
    sessions = spark.createDataFrame(rows, "platform string, locale_code string, visitor_id string, "
                                           "session_id string, item_indices array<int>")
    out = score_sessions(with_modes(sessions, ["per_item", "first_item"]), weights, scores,
                         ["latent", "loss", "reconstruct"], SMALL).collect()
    assert len(out) == 4
    for r in out:
        fw = kernels.encode(weights, kernels.Batch.of([r["item_indices"]]), scores, r["content_mode"])
        np.testing.assert_allclose(r["mu"], fw.mu[0], rtol=1e-12)
        _, logits = kernels.decode_logits(weights, fw.z)
        p = kernels.sigmoid(logits)
        assert r["bce"] == pytest.approx(kernels.bce(p, kernels.Batch.of([r["item_indices"]]).dense(slice(0, 1), n))[0])
        assert r["predicted_indices"] == [i for i in range(n) if round(p[0, i], 6) >= 0.5]


def test_precision_recall_pools_cells(spark):
    rows = [("per_item", [1, 3], [1, 2]), ("per_item", [1, 3], [1, 3]), ("per_item", [1, 3], [2, 3])]
    rec = spark.createDataFrame(rows, "content_mode string, predicted_indices array<int>, actual_indices array<int>")
    got = {r["content_mode"]: r for r in precision_recall(rec).collect()}
    assert got["per_item"]["precision"] == pytest.approx(2 / 3) and got["per_item"]["recall"] == pytest.approx(2 / 3)
    assert got["first_item"]["predicted"] == 0 and got["first_item"]["recall"] == 0.0


def test_seeded_latent_sample_is_standard_normal_and_repeatable(spark):
    from itinera.models.vae.scoring import sample_latent

    # Made-up sessions with zero mean and log-variance, so z is the noise itself.
    rows = [("web", "en", f"v{i}", f"s{i}", [0.0] * 20, [0.0] * 20) for i in range(200)]
    encoded = spark.createDataFrame(rows, "platform string, locale_code string, visitor_id string, "
                                          "session_id string, mu array<double>, logvar array<double>")
    z = np.array([r["z"] for r in sample_latent(encoded, 7).collect()])
    assert z.shape == (200, 20)
    assert abs(z.mean()) < 0.05 and 0.95 < z.std() < 1.05
    again = np.array([r["z"] for r in sample_latent(encoded, 7).orderBy("session_id").collect()])
    first = np.array([r["z"] for r in sample_latent(encoded, 7).orderBy("session_id").collect()])
    assert np.array_equal(again, first)
    other = np.array([r["z"] for r in sample_latent(encoded, 8).orderBy("session_id").collect()])
    assert not np.array_equal(first, other)


def test_best_epochs_table_agrees(spark):
    recalls = [0.1, 0.3, 0.3, 0.2, 0.05]
    history = spark.createDataFrame([(i, r) for i, r in enumerate(recalls, start=1)], "epoch int, recall double")
    marked = {r["epoch"]: r["saved"] for r in best_epochs_table(history, 2).collect()}
    records = [EpochRecord(i, 0.0, recall=r) for i, r in enumerate(recalls, start=1)]
    assert {e for e, s in marked.items() if s} == best_epochs(records, 2) == {2, 3}
