"""Show what each filter of a chain removes, in every order in which the filters could run.

For each part of a corpus (its sources, say) and each order of the filters, the audit
tells what a step removes and keeps, how much of its work earlier steps have done
already, what only it catches, and how many labelled good and toxic texts go with it.

1. Every document gets a bit for each filter that it fails. Repeated texts fail if a
   smaller id has the same text; a digest stands for the text, so texts aren't moved.
2. Documents are dealt to tasks by ranges of ids. For each range and filter, a sorted
   posting list has the failing documents, part after part. Unions of these lists are
   merged from smaller unions: each entry of the shorter list is looked up in the longer
   one by binary search, and only missing ones are put in. Where the parts begin in a
   union gives its size for each part.
3. Sizes add up over the ranges. All counts, for all orders, follow from the sizes of
   the unions: what a step removes is the union with its filter less the union before.

One part or one text may hold any share of the rows: ranges don't depend on parts, and
texts are grouped by digest with partial aggregation. The cost doubles with each filter.

Defined results: a null text is empty; a null part is the empty string; documents without
an id neither repeat others nor are repeated; rows repeated under one id count each;
several labels of one id count as one that has all their marks; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.llm import text_arrays as ta
from itinera.session import cut_lineage

# The text filters in the order of their bits: short, repetitive, upper-case and marked-up texts, then copies.
TEXT_FILTERS = "ABCDE"
RANGE_ROWS = 200_000
# Of each union: all documents in it, those labelled good, those labelled toxic.
COUNTS = 3


def _failing_bits(column: pa.Array, min_words: int, distinct_percent: int, upper_percent: int, marks: str) -> np.ndarray:
    data, bounds = ta.flat_bytes(column)
    starts, _, hashes = ta.blank_separated_words(data)
    words = np.diff(np.searchsorted(starts, bounds))
    numbers, unique = pd.factorize(hashes)
    owner = np.repeat(np.arange(len(column)), words)
    distinct = np.bincount(pd.unique(owner * max(1, len(unique)) + numbers) // max(1, len(unique)), minlength=len(column))

    def count(kind: np.ndarray) -> np.ndarray:
        return np.add.reduceat(kind[data], bounds[:-1], dtype=np.int64)

    values = np.arange(256)
    upper = count((values >= ord("A")) & (values <= ord("Z")))
    characters = count((values & 0xC0) != 0x80) - 1
    fails = (words < min_words, 100 * distinct < distinct_percent * words, 100 * upper > upper_percent * characters,
             count(np.isin(values, [ord(c) for c in marks])) > 0)
    return sum(f.astype(np.int32) << bit for bit, f in enumerate(fails))


def text_failures(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source",
                  min_words: int = 200, distinct_percent: int = 50, upper_percent: int = 2,
                  marks: str = "#$%&*|") -> DataFrame:
    """``id``, ``part`` and ``fails``, the bits of the failed ``TEXT_FILTERS``, of every document.

    A text fails A if it has under ``min_words`` words, B if under ``distinct_percent`` of
    100 words are distinct, C if more than ``upper_percent`` of 100 characters are A to Z,
    D if it has one of ``marks``, and E if a smaller id has the same text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in ta.chunks(batch.column(2)):
                digests = [hashlib.blake2b((t or "").encode(), digest_size=16).digest() for t in part.to_pylist()]
                bits = _failing_bits(part, min_words, distinct_percent, upper_percent, marks)
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(at, len(part)) for c in batch.columns[:2]), pa.array(digests, pa.binary()), pa.array(bits)],
                    ["id", "part", "digest", "fails"])
                at += len(part)

    rows = documents.select(F.col(id_col).cast("long").alias("id"),
                            F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                            F.col(text_col).alias("text"))
    found = cut_lineage(rows.mapInArrow(run, "id long, part string, digest binary, fails int"))
    first = found.groupBy("digest").agg(F.min("id").alias("id")).withColumn("is_first", F.lit(True))
    copy = F.col("id").isNotNull() & F.col("is_first").isNull()
    return found.join(first, ["digest", "id"], "left").select(
        "id", "part", (F.col("fails") + copy.cast("int") * (1 << TEXT_FILTERS.index("E"))).alias("fails"))


def _missing(longer: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each entry of one sorted list belongs in the other, and whether it is missing there."""
    at = np.searchsorted(longer, shorter)
    return at, np.append(longer, -1)[at] != shorter


def _union(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    longer, shorter = (a, b) if len(a) >= len(b) else (b, a)
    at, missing = _missing(longer, shorter)
    return np.insert(longer, at[missing], shorter[missing])


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    longer, shorter = (a, b) if len(a) >= len(b) else (b, a)
    return shorter[~_missing(longer, shorter)[1]]


def union_sizes(parts: np.ndarray, fails: np.ndarray, marks: np.ndarray, n_filters: int) -> np.ndarray:
    """Per part (0, 1, ...) the sizes of the unions of every set of posting lists.

    The columns are ``COUNTS`` for each set, by its bits; the empty set has the number
    of documents instead. ``marks`` has bit 0 for good and bit 1 for toxic documents.
    """
    order = np.argsort(parts, kind="stable")
    parts, fails, marks = parts[order], fails[order], marks[order]
    begins = np.searchsorted(parts, np.arange(parts.max(initial=-1) + 2))
    lists = [np.flatnonzero(fails >> bit & 1) for bit in range(n_filters)]
    marked = [np.flatnonzero(marks >> bit & 1) for bit in range(COUNTS - 1)]
    unions = [np.empty(0, np.int64)]
    sizes = np.zeros((len(begins) - 1, COUNTS << n_filters), np.int64)
    sizes[:, 0] = np.diff(begins)
    for chosen in range(1, 1 << n_filters):
        last = chosen.bit_length() - 1
        unions.append(_union(unions[chosen ^ 1 << last], lists[last]))
        for at, own in enumerate([unions[-1], *(_common(unions[-1], m) for m in marked)]):
            sizes[:, COUNTS * chosen + at] = np.diff(np.searchsorted(own, begins))
    return sizes


def _shares_in_all_orders(n_filters: int, own: int) -> list[int]:
    """What the size of each union adds to the documents that filter ``own`` removes, summed over all orders."""
    shares = [0] * (1 << n_filters)
    for before in range(1 << n_filters):
        if not before >> own & 1:
            k = before.bit_count()
            orders = math.factorial(k) * math.factorial(n_filters - 1 - k)
            shares[before | 1 << own] += orders
            # The empty union has size 0; its place holds the number of documents.
            shares[before] -= orders if before else 0
    return shares


def audit_filters(failures: DataFrame, labels: DataFrame, filters: Sequence[str] = TEXT_FILTERS,
                  label_id: str = "doc_id", good: str = "quality", toxic: str = "toxic") -> DataFrame:
    """Counts per ``part``, ``filter_order`` and ``step`` from a table of ``id``, ``part`` and ``fails``.

    ``filters`` names the bits of ``fails`` by one letter each. ``kept``, ``removed`` and
    ``redundant`` count documents after this step, removed by it, and failing it but
    removed before; ``unique_fails`` fail no other filter; ``good_lost`` and ``toxic_lost``
    are removed here and labelled 1; ``shapley`` sums the filter's ``removed`` over all orders.
    """
    n = len(filters)
    mark = lambda name, bit: F.max((F.col(name) == 1).cast("int")) * (1 << bit)
    marks = labels.groupBy(F.col(label_id).cast("long").alias("id")).agg(
        (F.coalesce(mark(good, 0), F.lit(0)) + F.coalesce(mark(toxic, 1), F.lit(0))).alias("marks"))
    rows = failures.join(marks, "id", "left").select("id", "part", "fails", F.coalesce("marks", F.lit(0)).alias("marks"))

    def sizes_of(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        parts = table.column("part").combine_chunks().dictionary_encode()
        sizes = union_sizes(*(np.asarray(c) for c in (parts.indices, table.column("fails"), table.column("marks"))), n)
        offsets = np.arange(len(sizes) + 1, dtype=np.int32) * sizes.shape[1]
        return pa.RecordBatch.from_arrays(
            [parts.dictionary, pa.ListArray.from_arrays(pa.array(offsets), pa.array(sizes.ravel()))], ["part", "sizes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= RANGE_ROWS:
                yield sizes_of(held)
                held = []
        if sum(map(len, held)):
            yield sizes_of(held)

    ranges = rows.repartitionByRange("id").sortWithinPartitions("id").select("part", "fails", "marks")
    parts = ranges.mapInArrow(run, "part string, sizes array<long>").groupBy("part").agg(
        F.array(*[F.sum(F.col("sizes")[i]) for i in range(COUNTS << n)]).alias("sizes"))

    order, step = F.col("filter_order"), F.col("step")
    letter = F.substring(order, step, F.lit(1))
    own = sum((letter == name).cast("int") * (1 << bit) for bit, name in enumerate(filters))
    before = sum((F.instr(order, name) < step).cast("int") * (1 << bit) for bit, name in enumerate(filters))

    def size(chosen: Column, at: int = 0) -> Column:
        return F.when(chosen == 0, F.lit(0)).otherwise(F.get("sizes", chosen * COUNTS + at))

    everything = (1 << n) - 1
    gained = lambda at: size(before + own, at) - size(before, at)
    unions = F.transform(F.sequence(F.lit(0), F.lit(everything)), lambda i: F.get("sizes", i * COUNTS))
    shares = [F.array(*map(F.lit, _shares_in_all_orders(n, bit))) for bit in range(n)]
    over_orders = F.array(*[F.aggregate(F.zip_with(unions, s, lambda a, b: a * b), F.lit(0).cast("long"), lambda a, b: a + b)
                            for s in shares])
    orders = F.array(*[F.lit("".join(p)) for p in permutations(filters)])
    steps = (
        parts.withColumn("over_orders", over_orders)
        .select("*", F.explode(orders).alias("filter_order"))
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step")))
    return steps.select(
        "part", "filter_order", "step",
        (F.col("sizes")[0] - size(before + own)).alias("kept"), gained(0).alias("removed"),
        (size(own) - gained(0)).alias("redundant"),
        (F.lit(0) + size(F.lit(everything)) - size(everything - own)).alias("unique_fails"),
        gained(1).alias("good_lost"), gained(2).alias("toxic_lost"),
        F.get("over_orders", F.instr(F.lit("".join(filters)), letter) - 1).alias("shapley"))
