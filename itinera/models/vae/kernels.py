"""NumPy forward and backward passes of the VAE for one batch of sessions.

These run inside Spark tasks on Arrow batches. A session is its sorted list of
visited indices x (the multi-hot vector of width N, kept sparse).

The two content layers are linear, so the score of index i is
s(i) = W2 (W1 E[i] + b1) + b2. The encoder input u has s(g(j)) at each visited
slot j and c = s(0) at every other slot (row 0 of E is zeros, so c is not 0),
where g(j) = j for ``per_item`` and the session's lowest index for
``first_item``. The first encoder layer therefore needs only the visited
columns: W3 u = c * rowsum(W3) + sum over visited j of W3[:, j] (u_j - c).

The decoder is dense in N; it is evaluated in row blocks whose cell count is
bounded, and only per-session results leave the task. Gradients follow
Kingma and Welling (2014); Adam follows Kingma and Ba (2015).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from itinera.models.vae.layers import VaeWeights

LOG_FLOOR = -100.0


def relu(x: np.ndarray) -> np.ndarray:
    return np.maximum(x, 0.0)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-x))


def item_projection(weights: VaeWeights, embeddings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of E -> (300-value projections, scalar scores)."""
    proj = embeddings @ weights.W[1].T + weights.b[1]
    score = proj @ weights.W[2][0] + weights.b[2][0]
    return proj, score


def item_scores(weights: VaeWeights, embeddings: np.ndarray) -> np.ndarray:
    """The scalar scores of :func:`item_projection` alone: both layers are linear, so they act as one vector."""
    return embeddings @ (weights.W[2][0] @ weights.W[1]) + (weights.W[2][0] @ weights.b[1] + weights.b[2][0])


def sum_by_key(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of the sorted ``keys``, and the sum of the ``rows`` of each."""
    distinct, first = np.unique(keys, return_index=True)
    return distinct, np.add.reduceat(rows, first, axis=0)


@dataclass
class Batch:
    """Visited indices of B sessions, flattened with their session numbers."""

    flat: np.ndarray  # all visited indices, session after session
    seg: np.ndarray  # session number of each flat entry
    size: int

    @classmethod
    def of(cls, lists) -> "Batch":
        lengths = np.fromiter((len(x) for x in lists), dtype=np.int64, count=len(lists))
        flat = np.concatenate([np.asarray(x, dtype=np.int64) for x in lists]) if len(lists) else np.zeros(0, np.int64)
        return cls(flat=flat, seg=np.repeat(np.arange(len(lists)), lengths), size=len(lists))

    def dense(self, rows: slice, width: int) -> np.ndarray:
        start, stop = rows.start, rows.stop
        x = np.zeros((stop - start, width))
        pick = (self.seg >= start) & (self.seg < stop)
        x[self.seg[pick] - start, self.flat[pick]] = 1.0
        return x


def content_slots(batch: Batch, scores: np.ndarray, mode: str) -> np.ndarray:
    """Index whose score fills each visited slot."""
    if mode == "per_item":
        return batch.flat
    if mode == "first_item":
        first = np.full(batch.size, np.iinfo(np.int64).max)
        np.minimum.at(first, batch.seg, batch.flat)
        return first[batch.seg]
    raise ValueError(f"unknown content mode {mode!r}")


def encoder_values(batch: Batch, scores: np.ndarray, mode: str) -> tuple[np.ndarray, float]:
    """Values at visited slots (aligned with ``batch.flat``) and the value c of every other slot."""
    return scores[content_slots(batch, scores, mode)], float(scores[0])


@dataclass
class Forward:
    a1: np.ndarray
    h: np.ndarray
    mu: np.ndarray
    logvar: np.ndarray
    z: np.ndarray
    delta: np.ndarray  # u_j - c at visited slots
    c: float


def encode(weights: VaeWeights, batch: Batch, scores: np.ndarray, mode: str,
           eps: np.ndarray | None = None) -> Forward:
    W3, b3 = weights.W[3], weights.b[3]
    visited, c = encoder_values(batch, scores, mode)
    delta = visited - c
    a1 = np.tile(b3 + c * W3.sum(axis=1), (batch.size, 1))
    if batch.flat.size:
        sessions, sums = sum_by_key(batch.seg, W3.T[batch.flat] * delta[:, None])
        a1[sessions] += sums
    h = relu(a1)
    mu = h @ weights.W[4].T + weights.b[4]
    logvar = h @ weights.W[5].T + weights.b[5]
    z = mu if eps is None else mu + eps * np.exp(0.5 * logvar)
    return Forward(a1=a1, h=h, mu=mu, logvar=logvar, z=z, delta=delta, c=c)


def decode_logits(weights: VaeWeights, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    a3 = z @ weights.W[6].T + weights.b[6]
    g = relu(a3)
    return a3, g @ weights.W[7].T + weights.b[7]


def kld(mu: np.ndarray, logvar: np.ndarray) -> np.ndarray:
    return -0.5 * np.sum(1.0 + logvar - mu * mu - np.exp(logvar), axis=1)


def bce(p: np.ndarray, x: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        lp = np.maximum(np.log(p), LOG_FLOOR)
        lq = np.maximum(np.log(1.0 - p), LOG_FLOOR)
    return -np.sum(x * lp + (1.0 - x) * lq, axis=1)


def row_blocks(n_rows: int, width: int, max_cells: int):
    step = max(1, max_cells // max(1, width))
    for start in range(0, n_rows, step):
        yield slice(start, min(n_rows, start + step))


def gaussian(seeds: np.ndarray, dims: int) -> np.ndarray:
    """Standard normal noise, one row per 64-bit seed (splitmix64 and Box-Muller)."""
    def mix(x):
        x = (x + np.uint64(0x9E3779B97F4A7C15)) & np.uint64(0xFFFFFFFFFFFFFFFF)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))

    with np.errstate(over="ignore"):
        base = seeds.astype(np.uint64)[:, None] * np.uint64(2 * dims + 1)
        k = np.arange(dims, dtype=np.uint64)[None, :]
        r1 = mix(base + np.uint64(2) * k)
        r2 = mix(base + np.uint64(2) * k + np.uint64(1))
    u1 = ((r1 >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)
    u2 = ((r2 >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)
    return np.sqrt(-2.0 * np.log(u1)) * np.cos(2.0 * np.pi * u2)


def gradients(weights: VaeWeights, embeddings: np.ndarray, batch: Batch, scores: np.ndarray, mode: str,
              eps: np.ndarray, max_cells: int) -> tuple[dict[str, np.ndarray], float]:
    """Summed gradients of (BCE + KLD) over the batch, and the summed loss.

    ``embeddings`` is the frozen content matrix E (N x content_dim).
    """
    W = weights.W
    n = weights.width
    fw = encode(weights, batch, scores, mode, eps)
    grads = {f"W{t}": np.zeros_like(W[t]) for t in W} | {f"b{t}": np.zeros_like(weights.b[t]) for t in W}
    loss = float(kld(fw.mu, fw.logvar).sum())
    dz = np.zeros_like(fw.z)
    for rows in row_blocks(batch.size, n, max_cells):
        a3, logits = decode_logits(weights, fw.z[rows])
        p = sigmoid(logits)
        x = batch.dense(rows, n)
        loss += float(bce(p, x).sum())
        dlogits = p - x
        g = relu(a3)
        grads["W7"] += dlogits.T @ g
        grads["b7"] += dlogits.sum(axis=0)
        da3 = (dlogits @ W[7]) * (a3 > 0)
        grads["W6"] += da3.T @ fw.z[rows]
        grads["b6"] += da3.sum(axis=0)
        dz[rows] = da3 @ W[6]
    std = np.exp(0.5 * fw.logvar)
    dmu = dz + fw.mu
    dlv = dz * eps * 0.5 * std + 0.5 * (np.exp(fw.logvar) - 1.0)
    grads["W4"] += dmu.T @ fw.h
    grads["b4"] += dmu.sum(axis=0)
    grads["W5"] += dlv.T @ fw.h
    grads["b5"] += dlv.sum(axis=0)
    da1 = (dmu @ W[4] + dlv @ W[5]) * (fw.a1 > 0)
    grads["b3"] += da1.sum(axis=0)
    # Encoder weights: every slot sees c, visited slots see c + delta.
    grads["W3"] += (da1.sum(axis=0) * fw.c)[:, None]
    if batch.flat.size:
        order = np.argsort(batch.flat, kind="stable")
        slots, sums = sum_by_key(batch.flat[order], da1[batch.seg[order]] * fw.delta[order, None])
        grads["W3"][:, slots] += sums.T
    # Gradient of each content score s(i), then of the two content layers.
    ds = np.zeros(n)
    du_all = da1 @ W[3].sum(axis=1)
    du_visited = np.einsum("kh,hk->k", da1[batch.seg], W[3][:, batch.flat]) if batch.flat.size else np.zeros(0)
    ds[0] += du_all.sum() - du_visited.sum()
    if batch.flat.size:
        np.add.at(ds, content_slots(batch, scores, mode), du_visited)
    touched = np.nonzero(ds)[0]
    weighted_e = ds[touched] @ embeddings[touched]
    grads["W2"] += (W[1] @ weighted_e + weights.b[1] * ds[touched].sum())[None, :]
    grads["b2"] += ds.sum()
    grads["W1"] += np.outer(W[2][0], weighted_e)
    grads["b1"] += W[2][0] * ds.sum()
    return grads, loss


@dataclass
class AdamState:
    step: int
    m: dict[str, np.ndarray]
    v: dict[str, np.ndarray]

    @classmethod
    def zeros(cls, weights: VaeWeights) -> "AdamState":
        names = [f"W{t}" for t in weights.W] + [f"b{t}" for t in weights.b]
        params = {**{f"W{t}": w for t, w in weights.W.items()}, **{f"b{t}": b for t, b in weights.b.items()}}
        return cls(0, {k: np.zeros_like(params[k]) for k in names}, {k: np.zeros_like(params[k]) for k in names})


def adam_step(weights: VaeWeights, grads: dict[str, np.ndarray], state: AdamState, lr: float,
              beta1: float = 0.9, beta2: float = 0.999, eps: float = 1e-8) -> None:
    """One Adam update of every parameter, in place."""
    state.step += 1
    c1 = 1.0 - beta1 ** state.step
    c2 = 1.0 - beta2 ** state.step
    for name, g in grads.items():
        target = weights.W if name[0] == "W" else weights.b
        t = int(name[1:])
        m = state.m[name] = beta1 * state.m[name] + (1.0 - beta1) * g
        v = state.v[name] = beta2 * state.v[name] + (1.0 - beta2) * g * g
        target[t] -= lr * (m / c1) / (np.sqrt(v / c2) + eps)
