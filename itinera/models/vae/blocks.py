"""Scoring sessions with a VAE whose weights stay in tables.

The two layers as wide as the catalogue (3 and 7) are cut into blocks of
``block_slots`` slots. Neither the driver nor a task ever holds all N slots; the
other layers have a fixed size and go to every task.

- *Encoder input.* Sessions are joined with the content scores by slot.
- *Encoding.* The first layer is a sparse matrix product: each session's visited
  slots meet the weights of their blocks, and the partial sums of a session add up.
- *Decoding.* Each block of output slots finds its share of a session's predicted
  slots, loss and best slots, and these are put together.

Sessions meet a block in groups of about ``group_sessions``, so that a block's
weights are copied once per group, and a group fits in one task. A session's
predicted slots grow with the catalogue, so the decoder's groups are smaller
where blocks are wide.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.config import SESSION_KEY, VaeParams
from itinera.models.vae import kernels
from itinera.models.vae.layers import VaeWeights, weights_from_table
from itinera.operators.joins import join_dimension
from itinera.session import cut_lineage


# Sessions times slots that a decoded group may have, in decoder blocks. Up to half of these slots are results.
GROUP_BLOCKS = 4


def fixed_layers(weights: DataFrame, layers: Sequence[int], params: VaeParams) -> VaeWeights:
    """NumPy copy of layers whose size doesn't depend on the catalogue."""
    return weights_from_table(weights.filter(F.col("layer").isin(list(layers))), params.max_broadcast_bytes)


def encoder_input(sessions: DataFrame, scores: DataFrame, n: int, keys: Sequence[str] = SESSION_KEY) -> DataFrame:
    """Add ``visited_values``, what the encoder sees at each visited slot, and ``other_value``, at every other slot.

    ``scores`` has the content score of every ``item_index``. In mode ``first_item``
    all visited slots have the score of the session's lowest slot.
    """
    own = [*keys, "content_mode"]
    per_item = F.col("content_mode") == "per_item"
    looked_up = F.when(per_item, F.col("item_indices")).otherwise(F.slice(F.array_sort("item_indices"), 1, 1))
    slots = sessions.select(*own, "item_indices", F.posexplode_outer(looked_up).alias("at", "item_index"))
    # Only one row of a session carries its slots.
    slots = slots.withColumn("item_indices", F.when(F.coalesce("at", F.lit(0)) == 0, F.col("item_indices")))
    found = join_dimension(slots, scores.select("item_index", "score"), "item_index", "left", n_rows=n)
    found = found.groupBy(*own).agg(
        F.first("item_indices", ignorenulls=True).alias("item_indices"),
        F.array_sort(F.collect_list(F.when(F.col("at").isNotNull(), F.struct("at", "score")))).alias("found"))
    values = F.transform("found", lambda v: v["score"])
    other = scores.filter("item_index = 0").select("score").first()[0]
    return found.select(
        *own, "item_indices",
        F.when(per_item, values).otherwise(F.flatten(F.array_repeat(values, F.size("item_indices")))).alias("visited_values"),
        F.lit(other).alias("other_value"))


def groups_of(n_sessions: int, params: VaeParams, slots: int = 1) -> int:
    """How many groups of about ``group_sessions``, or of fewer sessions where each has results for many ``slots``."""
    size = min(params.group_sessions, max(1, GROUP_BLOCKS * params.max_block_cells // slots))
    return max(1, math.ceil(n_sessions / size))


def meet(sessions: DataFrame, weights: DataFrame, groups: int, keys: Sequence[str], score, schema: str) -> DataFrame:
    """Give each group of sessions and the weights of one ``block`` to ``score`` together."""
    number = F.pmod(F.xxhash64(*keys), F.lit(groups)).cast("int")
    copies = weights.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    return sessions.withColumn("group", number).groupBy("block", "group").cogroup(
        copies.groupBy("block", "group")).applyInPandas(score, schema)


def encode(inputs: DataFrame, weights: DataFrame, n: int, n_sessions: int, params: VaeParams,
           keys: Sequence[str] = SESSION_KEY) -> DataFrame:
    """Latent ``mu`` and ``logvar`` of the sessions that :func:`encoder_input` returns, and the divergence loss ``kld``."""
    own, size, hidden = [*keys, "content_mode"], params.block_slots, params.hidden_dim
    visited = F.arrays_zip(F.col("item_indices").alias("slot"), F.col("visited_values").alias("value"))
    blocks = F.array_union(F.array(F.lit(0).cast("long")), F.transform("item_indices", lambda i: F.floor(i / size)))
    parts = inputs.withColumn("visited", visited).withColumn("block", F.explode(blocks)).withColumn(
        "visited", F.filter("visited", lambda v: F.floor(v["slot"] / size) == F.col("block")))
    parts = parts.select(
        *own, "block", F.when(F.col("block") == 0, F.col("item_indices")).alias("item_indices"),
        "other_value", F.transform("visited", lambda v: v["slot"] - F.col("block") * size).alias("slots"),
        F.transform("visited", lambda v: v["value"] - F.col("other_value")).alias("deltas"))
    layer = weights.filter("layer = 3")
    columns = layer.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit((n - 1) // size)))).select(
        F.col("block").cast("long"), "row", F.slice("weights", F.col("block") * size + 1, F.lit(size)).alias("weights"))

    def add_up(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty:
            return pd.DataFrame()
        matrix = np.stack(right.sort_values("row")["weights"].to_numpy()).T
        lengths = left["slots"].map(len).to_numpy()
        slots, deltas = (np.concatenate(left[c].to_numpy()) for c in ("slots", "deltas"))
        ends, total = np.cumsum(lengths), np.zeros((len(left), hidden))
        for rows in kernels.row_blocks(len(left), int(lengths.max()) * hidden, params.max_block_cells):
            there = np.flatnonzero(lengths[rows]) + rows.start
            if len(there):
                first, last = ends[there[0]] - lengths[there[0]], ends[there[-1]]
                terms = matrix[slots[first:last].astype(np.int64)] * deltas[first:last, None]
                total[there] = np.add.reduceat(terms, (ends - lengths)[there] - first)
        return left[[*own, "item_indices", "other_value"]].assign(total=list(total))

    kinds = ", ".join(f"`{c}` string" for c in own)
    sums = meet(parts, columns, groups_of(n_sessions, params), keys, add_up, f"{kinds}, item_indices array<int>, other_value double, total array<double>")
    sums = sums.groupBy(*own).agg(F.first("item_indices", ignorenulls=True).alias("item_indices"),
                                  F.first("other_value").alias("other_value"),
                                  Summarizer.sum(array_to_vector("total")).alias("total"))
    sums = sums.withColumn("total", vector_to_array("total"))
    # Every slot adds other_value times its weight, so the rows' sums stand for the slots not visited.
    units = {r.row: r for r in layer.select("row", "bias", F.aggregate("weights", F.lit(0.0), lambda a, w: a + w).alias("sum")).collect()}
    rest = np.asarray([[units[i].bias, units[i].sum] for i in range(hidden)])
    shared = inputs.sparkSession.sparkContext.broadcast((rest, fixed_layers(weights, (4, 5), params)))

    def latent(batches):
        (bias, total), small = shared.value[0].T, shared.value[1]
        for pdf in batches:
            if pdf.empty:
                continue
            h = kernels.relu(np.stack(pdf["total"].to_numpy()) + bias + pdf["other_value"].to_numpy()[:, None] * total)
            mu, logvar = (h @ small.W[t].T + small.b[t] for t in (4, 5))
            yield pdf[[*own, "item_indices"]].assign(mu=list(mu), logvar=list(logvar), kld=kernels.kld(mu, logvar))

    return sums.mapInPandas(
        latent, f"{kinds}, item_indices array<int>, mu array<double>, logvar array<double>, kld double")


def decode(encoded: DataFrame, weights: DataFrame, n: int, n_sessions: int, outputs: Sequence[str], params: VaeParams,
           keys: Sequence[str] = SESSION_KEY, top_k: int = 10, unseen_only: bool = False) -> DataFrame:
    """Add what ``outputs`` names to the sessions that :func:`encode` returns, decoded from ``mu`` without noise.

    ``reconstruct`` adds ``predicted_indices`` and ``actual_indices``, ``loss`` adds ``bce`` and ``loss``, and
    ``top_k`` adds ``top_indices`` and ``top_p``, without the session's own slots if ``unseen_only``.
    """
    own, size = [*keys, "content_mode"], params.block_slots
    parts = encoded.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit((n - 1) // size)))).withColumn(
        "slots", F.transform(F.filter("item_indices", lambda i: F.floor(i / size) == F.col("block")),
                             lambda i: i - F.col("block") * size))
    layer = weights.filter("layer = 7").select(F.floor(F.col("row") / size).cast("int").alias("block"), "row", "weights", "bias")
    small = encoded.sparkSession.sparkContext.broadcast(fixed_layers(weights, (6,), params))

    def score(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty:
            return pd.DataFrame()
        right = right.sort_values("row")
        w, b, first = np.stack(right["weights"].to_numpy()), right["bias"].to_numpy(), int(right["row"].iloc[0])
        mu, batch = np.stack(left["mu"].to_numpy()), kernels.Batch.of(left["slots"].to_list())
        hidden = kernels.relu(mu @ small.value.W[6].T + small.value.b[6])
        predicted, bce, best, best_p = [], [], [], []
        for rows in kernels.row_blocks(len(left), len(w), params.max_block_cells):
            p = kernels.sigmoid(hidden[rows] @ w.T + b)
            rounded = np.round(p, 6)
            seen = batch.dense(rows, len(w)) if unseen_only or "loss" in outputs else None
            if "reconstruct" in outputs:
                predicted += [(np.flatnonzero(r >= params.threshold) + first).astype(np.int32) for r in rounded]
            if "loss" in outputs:
                bce.append(kernels.bce(p, seen))
            if "top_k" in outputs:
                ranked = np.where(seen > 0, -1.0, rounded) if unseen_only else rounded
                if first == 0:
                    ranked[:, 0] = -1.0
                order = np.argsort(-ranked, axis=1, kind="stable")[:, :top_k]
                values = np.take_along_axis(ranked, order, axis=1)
                best += [o[v >= 0] + first for o, v in zip(order, values)]
                best_p += [v[v >= 0] for v in values]
        none = [None] * len(left)
        return left[[*own, "block"]].assign(predicted=predicted or none, bce=np.concatenate(bce) if bce else 0.0,
                                            best=best or none, best_p=best_p or none)

    kinds = ", ".join(f"`{c}` string" for c in own)
    groups = groups_of(n_sessions, params, min(size, n))
    found = meet(parts.select(*own, "block", "mu", "slots"), layer, groups, keys, score,
                  f"{kinds}, block int, predicted array<int>, bce double, best array<int>, best_p array<double>")
    pairs = F.transform(F.arrays_zip("best", "best_p"), lambda x: F.struct((-x["best_p"]).alias("p"), x["best"].alias("slot")))
    merged = {
        "reconstruct": [F.array_sort(F.flatten(F.collect_list("predicted"))).alias("predicted_indices")],
        "loss": [F.sum("bce").alias("bce")],
        "top_k": [F.slice(F.array_sort(F.flatten(F.collect_list(pairs))), 1, top_k).alias("best")],
    }
    found = found.groupBy(*own).agg(*[c for name in outputs if name in merged for c in merged[name]])
    same = [encoded[c].eqNullSafe(found[c]) for c in own]
    joined = encoded.join(found, same).select(
        encoded["*"], *[found[c] for c in found.columns if c not in own])
    added = {
        "reconstruct": {"actual_indices": F.col("item_indices")},
        "loss": {"loss": F.col("bce") + F.col("kld")},
        "top_k": {"top_indices": F.transform("best", lambda x: x["slot"]), "top_p": F.transform("best", lambda x: -x["p"])},
    }
    return joined.withColumns({c: v for name in outputs for c, v in added.get(name, {}).items()}).drop("best")


def score_sessions(sessions: DataFrame, weights: DataFrame, scores: DataFrame, n: int, outputs: Sequence[str],
                   params: VaeParams, keys: Sequence[str] = SESSION_KEY, top_k: int = 10,
                   unseen_only: bool = False) -> DataFrame:
    """Encode and decode sessions (key, ``item_indices``, ``content_mode``) with the weights table of width ``n``.

    ``outputs`` names what to add: ``latent`` needs no decoder, the others are those of :func:`decode`.
    """
    inputs = cut_lineage(encoder_input(sessions, scores, n, keys))
    n_sessions = inputs.count()
    encoded = encode(inputs, weights, n, n_sessions, params, keys)
    wanted = [o for o in outputs if o != "latent"]
    # The decoder reads the codes twice: to score them, and to put the results beside them.
    return decode(cut_lineage(encoded), weights, n, n_sessions, wanted, params, keys, top_k, unseen_only) if wanted else encoded
