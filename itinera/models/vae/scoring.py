"""Content embeddings, latent samples and metrics, and scoring with a model held in memory.

Training holds the whole model, after a size check, and validates with
:func:`score_sessions` here: each Arrow batch of sessions is scored by the NumPy
kernels in :mod:`itinera.models.vae.kernels`, and only per-session results come
back. Scoring with saved weights is done by :mod:`itinera.models.vae.blocks`,
which needs no copy of the model.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.config import SESSION_KEY, VaeParams
from itinera.models.vae import kernels
from itinera.models.vae.layers import VaeWeights

CONTENT_MODES = ("first_item", "per_item")

# Columns each output adds, as Spark DDL.
OUTPUT_COLUMNS = {
    "encoder_input": "visited_values array<double>, other_value double",
    "latent": "mu array<double>, logvar array<double>",
    "reconstruct": "predicted_indices array<int>, actual_indices array<int>",
    "loss": "bce double, kld double, loss double",
    "top_k": "top_indices array<int>, top_p array<double>",
}


def embed_descriptions(content: DataFrame, weights: VaeWeights) -> DataFrame:
    """``tour_id`` and ``embedding``, what the first content layer makes of each tour's description vector.

    Vectors are multiplied one at a time, so that equal ones get equal embeddings wherever they stand.
    """
    layer = content.sparkSession.sparkContext.broadcast((weights.W[1], weights.b[1]))

    def embed(batches: Iterable[pd.DataFrame]):
        w, b = layer.value
        for pdf in batches:
            found = [(w * np.asarray(v, np.float64)).sum(axis=1) + b for v in pdf["description_embeddings"]]
            yield pd.DataFrame({"tour_id": pdf["tour_id"], "embedding": found})

    return content.select("tour_id", "description_embeddings").mapInPandas(embed, "tour_id bigint, embedding array<double>")


def item_projection(spark: SparkSession, matrix: DataFrame, weights: VaeWeights) -> DataFrame:
    """``item_index``, 300-value ``projection`` and scalar ``score`` for every row of the content matrix."""
    content = VaeWeights({1: weights.W[1], 2: weights.W[2]}, {1: weights.b[1], 2: weights.b[2]})
    bc = spark.sparkContext.broadcast(content)

    def project(batches: Iterable[pd.DataFrame]):
        for pdf in batches:
            if pdf.empty:
                continue
            e = np.stack(pdf["embedding"].to_numpy()).astype(np.float64)
            proj, score = kernels.item_projection(bc.value, e)
            yield pd.DataFrame({"item_index": pdf["item_index"].to_numpy(), "projection": list(proj), "score": score})

    return matrix.mapInPandas(project, "item_index int, projection array<double>, score double")


def with_modes(sessions: DataFrame, modes: Sequence[str]) -> DataFrame:
    return sessions.withColumn("content_mode", F.explode(F.array(*[F.lit(m) for m in modes])))


def score_sessions(sessions: DataFrame, weights: VaeWeights, scores: np.ndarray, outputs: Sequence[str],
                   params: VaeParams, keys: Sequence[str] = SESSION_KEY, top_k: int = 10,
                   unseen_only: bool = False) -> DataFrame:
    """Score sessions (key, ``item_indices``, ``content_mode``) and add the requested outputs.

    ``outputs`` chooses among ``encoder_input``, ``latent``, ``reconstruct``,
    ``loss`` and ``top_k``; only the decoder-based ones evaluate the N-wide
    output layer. The latent code used for decoding is the mean (no noise).
    ``unseen_only`` leaves the session's own slots out of ``top_k``, which can
    then hold fewer than ``top_k`` slots.
    """
    spark = sessions.sparkSession
    size = weights.nbytes() + scores.nbytes
    if size > params.max_broadcast_bytes:
        raise ValueError(f"VAE model takes {size} bytes, above the {params.max_broadcast_bytes}-byte broadcast limit")
    bc = spark.sparkContext.broadcast((weights, scores))
    keys = list(keys)
    need_decoder = any(o in outputs for o in ("reconstruct", "loss", "top_k"))
    threshold, max_cells = params.threshold, params.max_block_cells

    def run(batches: Iterable[pd.DataFrame]):
        w, s = bc.value
        n = w.width
        for pdf in batches:
            if pdf.empty:
                continue
            out = pdf[keys + ["content_mode", "item_indices"]].copy()
            cols: dict[str, list] = {}
            parts = []
            for mode, group in pdf.groupby("content_mode", sort=False):
                idx = group.index.to_numpy()
                batch = kernels.Batch.of(group["item_indices"].to_list())
                fw = kernels.encode(w, batch, s, mode)
                part = {"_pos": idx}
                if "encoder_input" in outputs:
                    visited, c = kernels.encoder_values(batch, s, mode)
                    offsets = np.cumsum([0] + [len(x) for x in group["item_indices"]])
                    part["visited_values"] = [visited[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
                    part["other_value"] = np.full(batch.size, c)
                if "latent" in outputs:
                    part["mu"] = list(fw.mu)
                    part["logvar"] = list(fw.logvar)
                if need_decoder:
                    pred, bces, top_i, top_p = [], [], [], []
                    for rows in kernels.row_blocks(batch.size, n, max_cells):
                        _, logits = kernels.decode_logits(w, fw.z[rows])
                        p = kernels.sigmoid(logits)
                        pr = np.round(p, 6)
                        if "reconstruct" in outputs:
                            pred.extend(np.nonzero(r >= threshold)[0].astype(np.int32) for r in pr)
                        if "loss" in outputs:
                            bces.append(kernels.bce(p, batch.dense(rows, n)))
                        if "top_k" in outputs:
                            ranked = np.where(batch.dense(rows, n) > 0, -1.0, pr)[:, 1:] if unseen_only else pr[:, 1:]
                            order = np.argsort(-ranked, axis=1, kind="stable")[:, :top_k]
                            values = np.take_along_axis(ranked, order, axis=1)
                            top_i.extend((o[v >= 0] + 1).astype(np.int32) for o, v in zip(order, values))
                            top_p.extend(v[v >= 0] for v in values)
                    if "reconstruct" in outputs:
                        part["predicted_indices"] = pred
                        part["actual_indices"] = [np.asarray(x, dtype=np.int32) for x in group["item_indices"]]
                    if "loss" in outputs:
                        b = np.concatenate(bces) if bces else np.zeros(0)
                        k = kernels.kld(fw.mu, fw.logvar)
                        part["bce"], part["kld"], part["loss"] = b, k, b + k
                    if "top_k" in outputs:
                        part["top_indices"], part["top_p"] = top_i, top_p
                parts.append(pd.DataFrame(part))
            scored = pd.concat(parts).set_index("_pos").loc[out.index]
            for col in scored.columns:
                cols[col] = scored[col].to_list()
            yield out.assign(**cols)

    schema = ", ".join(
        [f"{k} string" for k in keys]
        + ["content_mode string", "item_indices array<int>"]
        + [OUTPUT_COLUMNS[o] for o in OUTPUT_COLUMNS if o in outputs]
    )
    return sessions.select(*keys, "content_mode", F.col("item_indices").cast("array<int>")).mapInPandas(run, schema)


def _uniform(seed: int, tag: str, keys: Sequence[str], k: Column) -> Column:
    h = F.xxhash64(F.lit(seed), F.lit(tag), *[F.col(c) for c in keys], k)
    return (F.pmod(h, F.lit(1 << 53)).cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))


def sample_latent(encoded: DataFrame, seed: int, keys: Sequence[str] = SESSION_KEY) -> DataFrame:
    """Add ``z = mu + eps * exp(logvar / 2)`` with seeded standard normal ``eps`` (Box-Muller on hashes).

    The noise is a function of the seed, the session key and the dimension, so
    it is the same on every run and on every retry of a task.
    """
    keys = list(keys)

    def z_at(k: Column) -> Column:
        u1 = _uniform(seed, "eps-u1", keys, k)
        u2 = _uniform(seed, "eps-u2", keys, k)
        eps = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * np.pi) * u2)
        return F.element_at("mu", k + 1) + eps * F.exp(F.element_at("logvar", k + 1) / F.lit(2.0))

    return encoded.withColumn("z", F.transform(F.sequence(F.lit(0), F.size("mu") - 1), z_at))


def precision_recall(reconstructed: DataFrame, modes: Sequence[str] = CONTENT_MODES) -> DataFrame:
    """Pooled precision and recall per content mode; 0 when a divisor is 0, one row per mode even without sessions."""
    spark = reconstructed.sparkSession
    sums = reconstructed.groupBy("content_mode").agg(
        F.sum(F.size(F.array_intersect("predicted_indices", "actual_indices"))).cast("bigint").alias("true_positives"),
        F.sum(F.size("predicted_indices")).cast("bigint").alias("predicted"),
        F.sum(F.size("actual_indices")).cast("bigint").alias("actual"),
    )
    all_modes = spark.createDataFrame([(m,) for m in modes], "content_mode string")
    joined = all_modes.join(F.broadcast(sums), "content_mode", "left").select(
        "content_mode", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("true_positives", "predicted", "actual")]
    )

    def ratio(num: str, den: str) -> Column:
        return F.when(F.col(den) > 0, F.col(num) / F.col(den)).otherwise(F.lit(0.0)).cast("double")

    return joined.select("*", ratio("true_positives", "predicted").alias("precision"),
                         ratio("true_positives", "actual").alias("recall"))
