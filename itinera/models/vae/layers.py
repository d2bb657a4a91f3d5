"""Layers of the content-aware VAE and their weights as a table.

Seven linear layers, numbered t = 1..7, each with a bias (sizes shown with the
production defaults; N = V+1 is the vocabulary width including slot 0):

1. content projection, 768 -> 300
2. content score, 300 -> 1
3. encoder, N -> 256 (ReLU)
4. latent mean, 256 -> 20
5. latent log-variance, 256 -> 20
6. decoder, 20 -> 256 (ReLU)
7. output, 256 -> N (sigmoid)

The weights table has one row per layer and output unit: ``layer``, ``row``,
``weights`` (one value per input) and ``bias``. Initial values follow a fixed
formula so that every run, and any SQL engine, can reproduce them. The table is
generated by Spark row by row; NumPy copies are made only for scoring and
training inside tasks, and their size is checked first.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.config import VaeParams
from itinera.schemas import WEIGHTS_SCHEMA

LAYER_NAMES = {1: "content", 2: "content_score", 3: "encoder", 4: "mu", 5: "logvar", 6: "decoder", 7: "output"}


def layer_shapes(n: int, params: VaeParams) -> dict[int, tuple[int, int]]:
    """Layer -> (inputs, outputs)."""
    return {
        1: (params.content_dim, params.item_dim),
        2: (params.item_dim, 1),
        3: (n, params.hidden_dim),
        4: (params.hidden_dim, params.latent_dim),
        5: (params.hidden_dim, params.latent_dim),
        6: (params.latent_dim, params.hidden_dim),
        7: (params.hidden_dim, n),
    }


def model_bytes(n: int, params: VaeParams) -> int:
    return 8 * sum((i + 1) * o for i, o in layer_shapes(n, params).values())


def init_weights(spark: SparkSession, n: int, params: VaeParams) -> DataFrame:
    """Deterministic stand-in weights: for layer t, output i, input j,
    weight = ((31i + 17j + 7t) mod 23 - 11) / (20 sqrt(inputs)) and
    bias = ((13i + 5t) mod 11 - 5) / 50.
    """
    tables = []
    for t, (inputs, outputs) in layer_shapes(n, params).items():
        scale = 20.0 * math.sqrt(inputs)
        i = F.col("id")
        weights = F.transform(
            F.sequence(F.lit(0), F.lit(inputs - 1)),
            lambda j: (F.pmod(i * 31 + j * 17 + F.lit(7 * t), F.lit(23)) - F.lit(11)).cast("double") / F.lit(scale),
        )
        bias = (F.pmod(i * 13 + F.lit(5 * t), F.lit(11)) - F.lit(5)).cast("double") / F.lit(50.0)
        tables.append(
            spark.range(outputs).select(
                F.lit(t).cast("int").alias("layer"), i.cast("int").alias("row"), weights.alias("weights"), bias.alias("bias")
            )
        )
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table)
    return out


def check_content_matrix(matrix: DataFrame, n: int, dimension: int) -> None:
    """Fail unless the matrix has exactly indices 0..n-1, each with ``dimension`` values."""
    row = matrix.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("item_index").alias("indices"),
        F.min("item_index").alias("lo"),
        F.max("item_index").alias("hi"),
        F.min(F.size("embedding")).alias("min_dim"),
        F.max(F.size("embedding")).alias("max_dim"),
    ).first()
    ok = (
        row["rows"] == n
        and row["indices"] == n
        and row["lo"] == 0
        and row["hi"] == n - 1
        and row["min_dim"] == dimension
        and row["max_dim"] == dimension
    )
    if not ok:
        raise ValueError(
            f"content matrix must be {n} x {dimension} with indices 0..{n - 1}; found {row['rows']} rows, "
            f"indices {row['lo']}..{row['hi']}, {row['min_dim']}..{row['max_dim']} values per row"
        )


@dataclass
class VaeWeights:
    """NumPy copy of the weights: ``W[t]`` is outputs x inputs, ``b[t]`` has one value per output."""

    W: dict[int, np.ndarray]
    b: dict[int, np.ndarray]

    @property
    def width(self) -> int:
        return self.W[3].shape[1]

    def copy(self) -> "VaeWeights":
        return VaeWeights({t: w.copy() for t, w in self.W.items()}, {t: v.copy() for t, v in self.b.items()})

    def nbytes(self) -> int:
        return sum(w.nbytes for w in self.W.values()) + sum(v.nbytes for v in self.b.values())


def weights_from_table(weights: DataFrame, max_bytes: int,
                       shapes: dict[int, tuple[int, int]] | None = None) -> VaeWeights:
    """Load the weights table into NumPy, after checking its size against ``max_bytes``.

    ``shapes`` (layer -> (inputs, outputs)), when known, saves the pass that measures the table.
    """
    if shapes is None:
        shape = weights.groupBy("layer").agg(F.count(F.lit(1)).alias("rows"),
                                             F.max(F.size("weights")).alias("cols")).collect()
        dims = {r["layer"]: (r["rows"], r["cols"]) for r in shape}
    else:
        dims = {t: (outputs, inputs) for t, (inputs, outputs) in shapes.items()}
    total = sum(8 * rows * (cols + 1) for rows, cols in dims.values())
    if total > max_bytes:
        raise ValueError(f"VAE weights take {total} bytes, above the {max_bytes}-byte limit for shipping to tasks")
    W = {t: np.zeros(d, dtype=np.float64) for t, d in dims.items()}
    b = {t: np.zeros(d[0], dtype=np.float64) for t, d in dims.items()}
    for row in weights.collect():
        W[row["layer"]][row["row"], :] = row["weights"]
        b[row["layer"]][row["row"]] = row["bias"]
    return VaeWeights(W, b)


def weights_to_table(spark: SparkSession, weights: VaeWeights) -> DataFrame:
    """The weights table of a NumPy model (written by training)."""
    rows = []
    for t in sorted(weights.W):
        w, bias = weights.W[t], weights.b[t]
        rows.extend((int(t), int(i), w[i].tolist(), float(bias[i])) for i in range(w.shape[0]))
    return spark.createDataFrame(rows, WEIGHTS_SCHEMA)
