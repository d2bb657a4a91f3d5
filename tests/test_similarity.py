"""Top-k cosine neighbours against a brute-force NumPy search."""

from __future__ import annotations

import numpy as np
import pytest

from itinera.operators.similarity import clustered_top_k, exact_top_k


def items(spark, n=300, d=16, seed=3):
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(6, d))
    vecs = centers[rng.integers(0, 6, n)] + 0.3 * rng.normal(size=(n, d))
    vecs[5] = vecs[4]  # an exact tie
    vecs[7] = 0.0  # a zero vector is never a query nor a neighbour
    rows = [(f"t{i}", i, [float(x) for x in v]) for i, v in enumerate(vecs)]
    return spark.createDataFrame(rows, "token string, idx int, vec array<double>"), vecs


def brute(vecs, k):
    norms = np.linalg.norm(vecs, axis=1)
    keep = np.nonzero(norms > 0)[0]
    unit = vecs[keep] / norms[keep, None]
    sims = unit @ unit.T
    out = {}
    for a, i in enumerate(keep):
        order = sorted((j for j in range(len(keep)) if j != a), key=lambda j: (-sims[a, j], keep[j]))[:k]
        out[f"t{i}"] = [(f"t{keep[j]}", sims[a, j]) for j in order]
    return out


def test_exact_matches_brute_force_across_blocks(spark):
    df, vecs = items(spark)
    got = {}
    for r in exact_top_k(df, "token", "idx", "vec", k=5, block_size=64).collect():
        got.setdefault(r["item"], {})[r["rank"]] = (r["neighbour"], r["similarity"])
    want = brute(vecs, 5)
    assert set(got) == set(want)
    for item, ranked in want.items():
        for rank, (nb, sim) in enumerate(ranked, start=1):
            g_nb, g_sim = got[item][rank]
            assert abs(g_sim - sim) < 1e-9
            assert g_nb == nb or abs(g_sim - sim) < 1e-12


def test_ties_go_to_the_smaller_key_across_blocks(spark):
    """Every vector is planted four times; its copies are its nearest, in order of key."""
    draws = np.random.default_rng(6).normal(size=(60, 24))
    df = spark.createDataFrame([(f"t{i}", i, draws[i % 60].tolist()) for i in range(240)], "token string, idx long, vec array<double>")
    for r in exact_top_k(df, "token", "idx", "vec", k=3, block_size=50).collect():
        own = int(r["item"][1:])
        copies = [i for i in range(own % 60, 240, 60) if i != own]
        assert r["neighbour"] == f"t{copies[r['rank'] - 1]}"


def test_blocks_meet_in_every_partition(spark):
    """Shuffle partitions stay apart, as they do when a catalogue is large."""
    df, vecs = items(spark)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        found = {(r["item"], r["rank"]): r["similarity"] for r in exact_top_k(df, "token", "idx", "vec", k=5, block_size=64).collect()}
    finally:
        spark.conf.set(merging, "true")
    want = {(item, rank): sim for item, near in brute(vecs, 5).items() for rank, (_, sim) in enumerate(near, start=1)}
    assert found == pytest.approx(want)


def test_approximate_recall(spark):
    """Blocks smaller than the catalogue, so the cluster search runs."""
    df, vecs = items(spark)
    want = brute(vecs, 10)
    found = {}
    for r in clustered_top_k(df, "token", "idx", "vec", k=10, block_size=64).collect():
        found.setdefault(r["item"], set()).add(r["neighbour"])
    recall = np.mean([len(found.get(i, set()) & {n for n, _ in nb}) / len(nb) for i, nb in want.items()])
    assert recall >= 0.9
    assert all(i not in nbs for i, nbs in found.items())


@pytest.mark.parametrize("spread", [0.1, 100.0])
def test_cluster_search_misses_nothing(spark, spread):
    """Three thousand vectors around sixty centres, close together or scattered evenly: 54 clusters, of which 6 are probed first."""
    draw = np.random.default_rng(7)
    vecs = draw.normal(size=(60, 12))[draw.integers(0, 60, 3000)] + spread * draw.normal(size=(3000, 12))
    df = spark.createDataFrame([(f"t{i}", i, v.tolist()) for i, v in enumerate(vecs)], "token string, idx long, vec array<double>")
    own = vecs / np.linalg.norm(vecs, axis=1, keepdims=True)
    sims = np.round(own @ own.T, 10)
    np.fill_diagonal(sims, -2)
    found = clustered_top_k(df, "token", "idx", "vec", k=5, n_probe=6, block_size=500).toPandas()
    assert len(found) == 5 * 3000
    at = found["item"].str[1:].astype(int).to_numpy(), found["neighbour"].str[1:].astype(int).to_numpy()
    assert np.allclose(np.sort(sims[at].reshape(-1)), np.sort(np.sort(sims, axis=1)[:, -5:].reshape(-1)))


@pytest.mark.parametrize("n", [1, 2, 5, 9])
def test_blocks_without_items(spark, n):
    """As many blocks as items: some stay empty."""
    df, vecs = items(spark, n=10)
    found = exact_top_k(df.filter(f"idx < {n}"), "token", "idx", "vec", k=3, block_size=1).collect()
    want = brute(vecs[:n], 3)
    assert {(r["item"], r["rank"]) for r in found} == {(item, rank) for item, near in want.items() for rank in range(1, len(near) + 1)}
