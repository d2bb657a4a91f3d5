"""Data-parallel VAE training on Spark, with one Spark job per epoch.

Each epoch deals the training sessions to tasks by a seeded hash, about
``sessions_per_task`` to each. A task starts from the epoch's weights and takes one Adam
step after another, one per batch of its sessions. At the end Spark averages the
tasks' weights and Adam moments, weighted by their sessions. The number of jobs
thus depends on the epochs alone, and a small training set, which fits in one
task, is trained exactly batch by batch. Sessions are sorted within a task, so
a task that is run again takes the same steps.

The content matrix E stays frozen. The driver and each task hold the model, its
moments and E, after a size check; they grow with the catalogue, not with the
sessions.

Validation scores the held-out sessions with z = mean and pools precision and
recall. Early stopping ends training after ``patience`` consecutive epochs
without a recall above the best so far; the ``n_saved`` epochs of highest
recall (earlier first on ties) keep their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itinera.config import SESSION_KEY, VaeParams
from itinera.models.vae import kernels
from itinera.models.vae.layers import VaeWeights
from itinera.models.vae.scoring import precision_recall, score_sessions, with_modes
from itinera.session import cut_lineage, temporary_tables

CHUNK = 1 << 16
LOSS_ROW = "__loss__"


@dataclass(frozen=True)
class TrainParams:
    epochs: int = 5
    batch_size: int = 256
    patience: int = 10
    n_saved: int = 2
    seed: int = 7
    sessions_per_task: int = 100_000


@dataclass
class EpochRecord:
    epoch: int
    mean_loss: float | None  # None when the epoch had no batches
    precision: float = 0.0
    recall: float = 0.0
    saved: bool = False


@dataclass
class TrainResult:
    weights: VaeWeights
    history: list[EpochRecord] = field(default_factory=list)
    saved: dict[int, VaeWeights] = field(default_factory=dict)
    # Per epoch and task: the sum of its batches' losses, and their number.
    task_losses: list[tuple[int, int, float, int]] = field(default_factory=list)


def content_matrix_array(matrix: DataFrame, n: int, max_bytes: int) -> np.ndarray:
    """E as an N x d array, after checking its size."""
    dim = matrix.select(F.max(F.size("embedding"))).first()[0] or 0
    if 4 * n * dim > max_bytes:
        raise ValueError(f"content matrix of {n} x {dim} floats is above the {max_bytes}-byte limit")
    e = np.zeros((n, dim), dtype=np.float32)
    for row in matrix.collect():
        e[row["item_index"]] = row["embedding"]
    return e


def _parameters(weights: VaeWeights, state: kernels.AdamState) -> dict[str, np.ndarray]:
    """Weights, biases and both Adam moments of each, by name."""
    own = {f"W{t}": w for t, w in weights.W.items()} | {f"b{t}": b for t, b in weights.b.items()}
    return own | {f"m{k}": v for k, v in state.m.items()} | {f"v{k}": v for k, v in state.v.items()}


def _flatten(parameters: dict[str, np.ndarray], share: float) -> pd.DataFrame:
    """The parameters times ``share``, in chunks."""
    rows = [(name, c, values[start:start + CHUNK] * share)
            for name, values in ((k, v.reshape(-1)) for k, v in parameters.items())
            for c, start in enumerate(range(0, values.size, CHUNK))]
    return pd.DataFrame(rows, columns=["name", "chunk", "values"])


def local_steps(batches: Iterable[pd.DataFrame], weights: VaeWeights, state: kernels.AdamState, e: np.ndarray,
                params: VaeParams, batch_size: int, epoch: int) -> tuple[list[float], int]:
    """One Adam step, in place, for every ``batch_size`` sessions; the batches' losses and the number of sessions."""
    def step(rows: pd.DataFrame) -> float:
        batch = kernels.Batch.of(rows["item_indices"].to_list())
        # Only the content scores that the batch uses.
        touched = np.union1d(batch.flat, [0])
        scores = np.zeros(weights.width)
        scores[touched] = kernels.item_scores(weights, e[touched].astype(np.float64))
        seeds = rows["_noise"].to_numpy().astype(np.int64).view(np.uint64) + np.uint64(epoch)
        grads, loss = kernels.gradients(weights, e, batch, scores, params.content_mode,
                                        kernels.gaussian(seeds, weights.W[4].shape[0]), params.max_block_cells)
        kernels.adam_step(weights, grads, state, params.learning_rate, params.beta1, params.beta2, params.eps)
        return loss

    losses, held, count = [], None, 0
    for rows in batches:
        held = rows if held is None else pd.concat([held, rows])
        count += len(rows)
        while len(held) >= batch_size:
            losses.append(step(held[:batch_size]))
            held = held[batch_size:]
    if held is not None and len(held):
        losses.append(step(held))
    return losses, count


def train_epoch(spark: SparkSession, sessions: DataFrame, n_sessions: int, weights: VaeWeights, state: kernels.AdamState,
                e_bc, params: VaeParams, train_params: TrainParams, epoch: int) -> list[tuple[int, float, int]]:
    """Train on all sessions (``item_indices`` and ``_noise``) once, in place; sum and number of losses of each task."""
    tasks = max(1, math.ceil(n_sessions / train_params.sessions_per_task))
    bc = spark.sparkContext.broadcast((weights, state))
    batch_size = train_params.batch_size

    def run(batches: Iterable[pd.DataFrame]):
        from pyspark import TaskContext

        own, before = bc.value
        own, moments = own.copy(), kernels.AdamState(before.step, dict(before.m), dict(before.v))
        losses, count = local_steps(batches, own, moments, e_bc.value, params, batch_size, epoch)
        if count:
            yield _flatten(_parameters(own, moments), count / n_sessions)
            figures = np.array([sum(losses), len(losses)], dtype=np.float64)
            yield pd.DataFrame({"name": [LOSS_ROW], "chunk": [TaskContext.get().partitionId()], "values": [figures]})

    order = F.xxhash64(F.lit(train_params.seed), F.lit(epoch), "_noise")
    dealt = sessions.select("item_indices", "_noise", order.alias("_order")).repartition(tasks, "_order")
    parts = dealt.sortWithinPartitions("_order", "item_indices").mapInPandas(run, "name string, chunk int, values array<double>")
    summed = parts.groupBy("name", "chunk").agg(Summarizer.sum(array_to_vector("values")).alias("total")).collect()
    figures = [(r["chunk"], float(r["total"][0]), int(r["total"][1])) for r in summed if r["name"] == LOSS_ROW]
    if figures:
        targets = _parameters(weights, state)
        for r in summed:
            if r["name"] != LOSS_ROW:
                values = r["total"].toArray()
                targets[r["name"]].reshape(-1)[r["chunk"] * CHUNK:r["chunk"] * CHUNK + values.size] = values
        state.step += max(n for _, _, n in figures)
    bc.unpersist()
    return sorted(figures)


def _scores(w: VaeWeights, e: np.ndarray) -> np.ndarray:
    return kernels.item_projection(w, e)[1]


def validate(sessions: DataFrame, weights: VaeWeights, e: np.ndarray, params: VaeParams,
             keys: Sequence[str]) -> tuple[float, float]:
    scores = _scores(weights, e.astype(np.float64))
    rec = score_sessions(with_modes(sessions, [params.content_mode]), weights, scores, ["reconstruct"], params, keys)
    row = precision_recall(rec, [params.content_mode]).first()
    return float(row["precision"]), float(row["recall"])


@temporary_tables()
def train(spark: SparkSession, sessions: DataFrame, matrix: DataFrame, initial: VaeWeights, params: VaeParams,
          train_params: TrainParams, validation: DataFrame | None = None,
          keys: Sequence[str] = SESSION_KEY) -> TrainResult:
    """Train from ``initial`` on ``sessions`` (key and ``item_indices``) with E = ``matrix`` frozen.

    With ``validation`` sessions, validate after every epoch and stop early;
    otherwise run the given number of epochs.
    """
    keys = list(keys)
    weights = initial.copy()
    n = weights.width
    e = content_matrix_array(matrix, n, params.max_broadcast_bytes)
    e_bc = spark.sparkContext.broadcast(e)
    noise = F.xxhash64(F.lit(params.seed), F.lit("train-noise"), *[F.col(k) for k in keys])
    prepared = cut_lineage(sessions.select(*keys, F.col("item_indices").cast("array<int>"), noise.alias("_noise")))
    n_sessions = prepared.count()
    state = kernels.AdamState.zeros(weights)
    result = TrainResult(weights)
    stopper = EarlyStopping(train_params.patience)
    n_validation = 0
    if validation is not None:
        # Every epoch reads these sessions again.
        validation = cut_lineage(validation.select(*keys, "item_indices"))
        n_validation = validation.count()
    for epoch in range(1, train_params.epochs + 1):
        figures = train_epoch(spark, prepared, n_sessions, weights, state, e_bc, params, train_params, epoch)
        result.task_losses += [(epoch, *f) for f in figures]
        n_batches = sum(n for _, _, n in figures)
        record = EpochRecord(epoch, sum(loss for _, loss, _ in figures) / n_batches if n_batches else None)
        result.history.append(record)
        if validation is None:
            continue
        if n_validation:
            record.precision, record.recall = validate(validation, weights, e, params, keys)
        _keep_best(result, record, weights, train_params.n_saved)
        if stopper.should_stop(record.recall):
            break
    e_bc.unpersist()
    return result


def loss_history(spark: SparkSession, result: "TrainResult") -> DataFrame:
    """Per epoch and task the sum ``loss`` of its ``batches``' losses, with the epoch's mean and the running mean so far.

    Both means divide by the number of batches, not sessions, since each batch
    loss is already a sum over its sessions.
    """
    rows = spark.createDataFrame(result.task_losses, "epoch int, task int, loss double, batches int")
    mean = lambda over: F.sum("loss").over(over) / F.sum("batches").over(over)
    running = Window.orderBy("epoch").rangeBetween(Window.unboundedPreceding, 0)
    return rows.select("*", mean(Window.partitionBy("epoch")).alias("epoch_mean_loss"), mean(running).alias("running_mean_loss"))


class EarlyStopping:
    """Stop after ``patience`` consecutive scores that do not beat the best so far."""

    def __init__(self, patience: int):
        self.patience = patience
        self.best: float | None = None
        self.stale = 0

    def should_stop(self, score: float) -> bool:
        if self.best is None or score > self.best:
            self.best, self.stale = score, 0
            return False
        self.stale += 1
        return self.stale >= self.patience


def best_epochs(history: Sequence[EpochRecord], n_saved: int) -> set[int]:
    """The ``n_saved`` epochs of highest recall; earlier epochs win ties."""
    return {r.epoch for r in sorted(history, key=lambda r: (-r.recall, r.epoch))[:n_saved]}


def best_epochs_table(history: DataFrame, n_saved: int) -> DataFrame:
    """The history table with ``saved`` marking its ``n_saved`` epochs of highest recall, earlier first on ties."""
    best = history.orderBy(F.desc("recall"), F.asc("epoch")).limit(n_saved).select("epoch", F.lit(True).alias("_best"))
    return history.join(F.broadcast(best), "epoch", "left").withColumn(
        "saved", F.coalesce(F.col("_best"), F.lit(False))
    ).drop("_best")


def _keep_best(result: TrainResult, record: EpochRecord, weights: VaeWeights, n_saved: int) -> None:
    """Keep the weights of the ``n_saved`` best epochs by recall; earlier epochs win ties."""
    keep = best_epochs(result.history, n_saved)
    for r in result.history:
        r.saved = r.epoch in keep
    if record.epoch in keep:
        result.saved[record.epoch] = weights.copy()
    for epoch in list(result.saved):
        if epoch not in keep:
            del result.saved[epoch]
