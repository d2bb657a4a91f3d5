"""Joins against a dimension-sized table, broadcast only behind a size check.

A dimension here is an aggregate of the fact table (popular tours, the
vocabulary, cleaned content vectors). Its row count is bounded by the tour
catalogue, not by the number of events, but the catalogue can still be large.
The dimension is materialised in the shared checkpoint folder, counted, and
broadcast only when its estimated size is under the limit. Beyond the limit the
join is a shuffle join; AQE's skew handling then splits the partition of a hot
key (one tour may hold a large share of all views) across several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itinera.session import cut_lineage

# Broadcast a dimension only when it is estimated below this many bytes.
DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_row_bytes(schema: T.StructType, array_length: int = 768) -> int:
    """Rough bytes per row: fixed widths, 32 bytes per string, arrays at ``array_length``."""

    def size(dt: T.DataType) -> int:
        if isinstance(dt, T.StructType):
            return sum(size(f.dataType) for f in dt.fields)
        if isinstance(dt, T.ArrayType):
            return 16 + array_length * size(dt.elementType)
        if isinstance(dt, (T.StringType, T.BinaryType)):
            return 32
        if isinstance(dt, (T.BooleanType, T.ByteType)):
            return 1
        if isinstance(dt, (T.IntegerType, T.FloatType, T.DateType, T.ShortType)):
            return 4
        return 8

    return 16 + size(schema)


def materialise(dim: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a dimension and return it with its row count."""
    frozen = cut_lineage(dim)
    return frozen, frozen.count()


def fits_broadcast(dim: DataFrame, n_rows: int, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> bool:
    return n_rows * estimated_row_bytes(dim.schema) <= max_bytes


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "inner",
                   n_rows: int | None = None, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Join ``fact`` to a dimension, broadcasting it when it is provably small.

    ``n_rows`` is the dimension's known row count; without it the dimension is
    checkpointed and counted first.
    """
    if n_rows is None:
        dim, n_rows = materialise(dim)
    if fits_broadcast(dim, n_rows, max_bytes):
        return fact.join(F.broadcast(dim), on, how)
    return fact.join(dim, on, how)
