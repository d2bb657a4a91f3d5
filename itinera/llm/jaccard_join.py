"""Find texts whose sets of five-word shingles are 80 % alike or more, by a chosen-path join.

1. *Copies.* Texts with the same words are one node, so a text that occurs a
   million times is compared once.
2. *Paths.* Each node keeps one minimum hash of its shingles for each of 64
   coordinates; two sets agree on a coordinate as often as they are alike. A run
   picks a few coordinates by chance and sends every node down the paths named by
   its values there. Nodes that meet on a path form a bucket. Buckets that are too
   large are split again in the same way. Small ones are compared by brute
   force. As many runs are made as the target recall needs.
3. *Groups.* Buckets return only links that join groups not yet joined, never all
   pairs. Chains of links make candidate groups.
4. *Exact check.* Within each candidate group the shingle sets themselves are
   compared, all with all, and similar ones are linked and counted. Buckets and
   groups beyond ``block_rows`` are cut into blocks and compared block by block,
   in separate tasks; nothing is capped.

Words are runs of characters other than space and tab to carriage return, as
written. Shingles travel as 64-bit hashes.

Defined results: texts of one to four words have one shingle, the whole text;
null texts and texts without a word are alone in their class, without links;
repeated rows are copies of each other, also under one id or none; a class is named
by its smallest id, and has none if no row of it has one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.llm import text_arrays as ta
from itinera.llm.components import component_roots
from itinera.operators.joins import join_dimension
from itinera.session import cut_lineage

COORDINATES = 64
SHINGLE = 5
LEVELS = 3
# A pair on the threshold agrees on 51 of 64 coordinates on average, and on 40 or more in 999 of 1,000 cases.
MARGIN = 11


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes of all texts end to end, the number of shingles of each text, and a hash of each text's words."""
    data, bounds = ta.flat_bytes(column)
    starts, _, hashes = ta.blank_separated_words(data)
    first = np.searchsorted(starts, bounds)
    words = np.diff(first)
    combined = hashes.copy()
    for step in range(1, SHINGLE):
        combined[:-step] = combined[:-step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:]
    # A text's last shingle starts four words before its end; a short text's only one takes all its words.
    counts = np.where(words >= SHINGLE, words - SHINGLE + 1, np.minimum(words, 1))
    offsets = np.cumsum(counts) - counts
    place = np.repeat(first[:-1] - offsets, counts) + np.arange(counts.sum())
    full = np.flatnonzero(words)
    whole = np.zeros(len(words), np.uint64)
    if len(full):
        whole[full] = ta.segment_hashes(hashes, first[:-1][full])
    result = combined[place]
    short = np.flatnonzero((words > 0) & (words < SHINGLE))
    result[offsets[short]] = whole[short]
    return ta.mix(result), counts, whole


def minimum_hashes(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each text with shingles, the smallest of its hashes under each of 64 scramblings."""
    starts = (np.cumsum(counts) - counts)[counts > 0]
    low, high = hashes.astype(np.uint32), (hashes >> np.uint64(32)).astype(np.uint32)
    found = np.empty((len(starts), COORDINATES), np.uint32)
    factors = np.random.default_rng(17).integers(0, 1 << 31, COORDINATES, np.uint32) * np.uint32(2) + np.uint32(1)
    for k, factor in enumerate(factors):
        found[:, k] = np.minimum.reduceat((low ^ factor) * factor + high, starts)
    return found


def _chosen(paths: np.ndarray, similarity: float) -> np.ndarray:
    """Which coordinates each path splits on: one at least, 1 / similarity on average or more."""
    draws = ta.mix(paths[:, None] + np.arange(1, COORDINATES + 1, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    chosen = draws < np.uint64(int(2 ** 64 / (COORDINATES * similarity)))
    chosen[np.arange(len(paths)), draws.argmin(axis=1)] = True
    return chosen


def _child(paths: np.ndarray, coordinates: np.ndarray, values: np.ndarray) -> np.ndarray:
    return ta.mix(ta.mix(paths + coordinates.astype(np.uint64)) ^ values.astype(np.uint64))


def _sketched(documents: DataFrame) -> DataFrame:
    """``row``, ``id``, ``words`` (hash) and ``hashes`` of every document; the last null without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in ta.chunks(batch.column(2)):
                hashes, counts, whole = shingles(part)
                found = np.full(len(part), None, object)
                if len(hashes):
                    found[counts > 0] = [x.tobytes() for x in minimum_hashes(hashes, counts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), batch.column(1).slice(at, len(part)),
                     pa.array(whole.view(np.int64)), pa.array(found, pa.binary())], ["row", "id", "words", "hashes"])
                at += len(part)

    kind = documents.schema["id"].dataType.simpleString()
    return documents.select("row", "id", "text").mapInArrow(run, f"row long, id {kind}, words long, hashes binary")


def _first_paths(nodes: DataFrame, runs: int, similarity: float) -> DataFrame:
    """``path``, ``row`` and ``sketch`` (the lowest byte of each hash) for every path a node takes from the roots."""
    roots = ta.mix(np.arange(1, runs + 1, dtype=np.uint64))
    run_of, coordinate = np.nonzero(_chosen(roots, similarity))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, COORDINATES)
                sketches = pa.array([x.tobytes() for x in values.astype(np.uint8)], pa.binary())
                for root, at in zip(roots[run_of], coordinate):
                    paths = _child(np.full(len(values), root), np.full(len(values), at), values[:, at])
                    yield pa.RecordBatch.from_arrays([pa.array(paths.view(np.int64)), batch.column(0), sketches],
                                                     ["path", "row", "sketch"])

    return nodes.select("row", "hashes").mapInArrow(run, "path long, row long, sketch binary")


def _next_paths(rows: DataFrame, similarity: float) -> DataFrame:
    """Split paths once more, on the sketches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                paths = np.asarray(batch.column(0), np.int64).view(np.uint64)
                values = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(-1, COORDINATES)
                numbers, unique, _ = ta.distinct(paths)
                at, coordinate = np.nonzero(_chosen(unique, similarity)[numbers])
                children = _child(paths[at], coordinate, values[at, coordinate])
                taken = batch.take(pa.array(at))
                yield pa.RecordBatch.from_arrays([pa.array(children.view(np.int64)), taken.column(1), taken.column(2)],
                                                 ["path", "row", "sketch"])

    return rows.select("path", "row", "sketch").mapInArrow(run, "path long, row long, sketch binary")


def in_blocks(rows: DataFrame) -> DataFrame:
    """Deal the rows of each group into pairs of its ``blocks``: ``low`` and ``high``, with the row's own as ``block``.

    A group of one block is paired with itself.
    """
    return (
        rows.withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))


def with_blocks(rows: DataFrame, key: str, block_rows: int) -> tuple[DataFrame, bool]:
    """Add ``blocks``, the number of blocks of up to ``block_rows`` rows in the row's group; is any above 1?

    Only groups larger than a block are listed and joined: at most one for every ``block_rows`` rows.
    """
    large = cut_lineage(rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > block_rows)
                        .select(key, F.ceil(F.col("n") / block_rows).cast("int").alias("blocks")))
    count = large.count()
    if not count:
        return rows.withColumn("blocks", F.lit(1)), False
    return join_dimension(rows, large, key, "left", n_rows=count).withColumn("blocks", F.coalesce("blocks", F.lit(1))), True


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows sorted by their first ``keys`` columns, cut only between groups."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = [c[-1] for c in batch.columns[:keys]]
        same = np.ones(batch.num_rows, bool)
        for column, value in zip(batch.columns[:keys], last):
            same &= np.asarray(column) == value.as_py()
        cut = int(np.flatnonzero(~same)[-1]) + 1 if not same.all() else 0
        if held and (cut or [c[-1].as_py() for c in held[-1].columns[:keys]] != [v.as_py() for v in last]):
            held.append(batch.slice(0, cut))
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def group_ends(table: pa.Table, keys: int) -> np.ndarray:
    """For each row the end of its group."""
    change = np.zeros(len(table) - 1, bool)
    for column in table.columns[:keys]:
        values = np.asarray(column)
        change |= values[1:] != values[:-1]
    ends = np.append(np.flatnonzero(change) + 1, len(table))
    return np.repeat(ends, np.diff(ends, prepend=0))


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows, and all rows that share their labels, the smallest label."""
    while len(a):
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        open_ = low != high
        a, b, low, high = a[open_], b[open_], low[open_], high[open_]
        np.minimum.at(labels, high, low)
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def _bucket_links(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Compare all rows of a bucket that are not joined yet; every joined row with its group's first."""
    for table in whole_groups(batches, 3):
        rows, block = np.asarray(table["row"]), np.asarray(table["block"])
        apart = np.asarray(table["low"]) != np.asarray(table["high"])
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, COORDINATES)
        left = group_ends(table, 3) - np.arange(len(table)) - 1
        labels = np.arange(len(table))
        open_, step = np.flatnonzero(left > 0), 1
        while len(open_):
            a, b = open_, open_ + step
            new = (labels[a] != labels[b]) & ~(apart[a] & (block[a] == block[b]))
            a, b = a[new], b[new]
            alike = np.count_nonzero(sketches[a] == sketches[b], axis=1) >= least
            join_labels(labels, a[alike], b[alike])
            step += 1
            open_ = open_[left[open_] >= step]
        joined = labels != np.arange(len(table))
        yield pa.RecordBatch.from_arrays([pa.array(rows[joined]), pa.array(rows[labels[joined]])], ["a", "b"])


def candidate_links(nodes: DataFrame, similarity: float, recall: float, block_rows: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all nodes likely to be similar; far fewer than pairs."""
    runs = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** LEVELS))
    least = round(similarity * COORDINATES) - MARGIN
    rows, found = cut_lineage(_first_paths(nodes, runs, similarity)), []
    for level in range(1, LEVELS + 1):
        rows, split = with_blocks(rows, "path", block_rows)
        small = rows.filter("blocks = 1") if split and level < LEVELS else rows
        found.append(
            in_blocks(small).select("path", "low", "high", "block", "row", "sketch")
            .repartition("path", "low", "high").sortWithinPartitions("path", "low", "high")
            .mapInArrow(lambda batches: _bucket_links(batches, least), "a long, b long"))
        if not split or level == LEVELS:
            break
        rows = cut_lineage(_next_paths(rows.filter("blocks > 1"), similarity))
    return cut_lineage(reduce(DataFrame.union, found).distinct())


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shared elements of each two sets."""
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    numbers, unique, _ = ta.distinct(values)
    often = np.bincount(numbers) > 1
    column = np.cumsum(often) - 1
    keep = often[numbers]
    owner, column = owner[keep], column[numbers[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for first in range(0, int(often.sum()), width):
        low, high = np.searchsorted(column, [first, first + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[low:high], column[low:high] - first] = 1
        shared += part @ part.T
    return shared


def _exact_links(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """For each row of a group the number of similar documents in it, and the first row it is joined with."""
    for table in whole_groups(batches, 3):
        rows, block, copies = (np.asarray(table[name]) for name in ("row", "block", "copies"))
        apart = np.asarray(table["low"]) != np.asarray(table["high"])
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        roots, links = rows.copy(), np.zeros(len(rows), np.int64)
        for end in np.unique(ends := group_ends(table, 3)).tolist():
            own = np.arange(np.searchsorted(ends, end), end)
            sizes = np.asarray([len(sets[i]) for i in own])
            shared = _overlaps([sets[i] for i in own])
            alike = shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-6
            np.fill_diagonal(alike, False)
            if apart[own[0]]:
                alike &= block[own][:, None] != block[own][None, :]
            links[own] = alike @ copies[own]
            labels = np.arange(len(own))
            join_labels(labels, *np.nonzero(np.triu(alike)))
            roots[own] = rows[own][labels]
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(roots), pa.array(links)], ["row", "root", "links"])


def _with_shingles(documents: DataFrame, members: DataFrame, members_count: int) -> DataFrame:
    """The members (``row``, ``copies``, ``part``, ``blocks``) with their sets of shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in ta.chunks(batch.column(4)):
                hashes, counts, _ = shingles(part)
                sets = [np.unique(x).tobytes() for x in np.split(hashes, np.cumsum(counts)[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(at, len(part)).columns[:4], pa.array(sets, pa.binary())],
                    ["part", "row", "copies", "blocks", "shingles"])
                at += len(part)

    joined = join_dimension(documents.select("row", "text"), members, "row", n_rows=members_count)
    return joined.select("part", "row", "copies", "blocks", "text").mapInArrow(
        run, "part long, row long, copies long, blocks int, shingles binary")


def _classes(texts: DataFrame, similarity: float = 0.8, recall: float = 0.99,
             block_rows: int = 1024) -> tuple[DataFrame, DataFrame]:
    """Sketched rows of the stored ``texts`` (``row``, ``id``, ``text``), and the class of each wording.

    A class has ``first``, its row with the smallest id; rows without an id come last.
    """
    rows = cut_lineage(_sketched(texts))
    copies = cut_lineage(
        rows.filter(F.col("hashes").isNotNull()).groupBy("words")
        .agg(F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "row")).alias("first"), F.count(F.lit(1)).alias("copies"))
        .select("words", "first", "first.row", "copies"))
    nodes = rows.select("row", "hashes").join(copies.select("row"), "row")

    parts = component_roots(candidate_links(nodes, similarity, recall, block_rows))
    parts = cut_lineage(parts.union(parts.select("root", "root").distinct()).toDF("row", "part"))
    members = cut_lineage(with_blocks(copies.select("row", "copies").join(parts, "row"), "part", block_rows)[0])
    checked = cut_lineage(
        in_blocks(_with_shingles(texts, members, members.count()))
        .select("part", "low", "high", "block", "row", "copies", "shingles")
        .repartition("part", "low", "high").sortWithinPartitions("part", "low", "high")
        .mapInArrow(lambda batches: _exact_links(batches, similarity), "row long, root long, links long"))

    links = checked.groupBy("row").agg(F.sum("links").alias("links"))
    roots = component_roots(checked.select("row", "root"))
    named = (
        copies.join(links, "row", "left").join(roots.withColumnRenamed("node", "row"), "row", "left")
        .withColumn("root", F.coalesce("root", "row")))
    firsts = named.groupBy("root").agg(F.min("first").alias("first"))
    return rows, named.drop("first").join(firsts, "root").select(
        "words", "first", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))


def similarity_classes(documents: DataFrame, similarity: float = 0.8, recall: float = 0.99, block_rows: int = 1024,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with ``class_id`` and ``n_links``, the number of other documents similar to it.

    Documents linked directly or through others share a class.
    """
    texts = cut_lineage(documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    rows, classes = _classes(texts, similarity, recall, block_rows)
    classes = classes.select("words", F.col("first.id").alias("class_id"), "n_links")
    key = F.when(F.col("hashes").isNotNull(), F.col("words")).alias("words")
    return rows.select("id", key).join(classes, "words", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def one_of_each_class(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without near copies: of each class, one row with the smallest id stays.

    Rows are told apart by a number stored with them, so ids may repeat or be null.
    """
    stored = cut_lineage(documents.withColumn("__row", F.monotonically_increasing_id()))
    rows, classes = _classes(stored.select(
        F.col("__row").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text")), **options)
    alone = rows.filter(F.col("hashes").isNull()).select("row")
    kept = cut_lineage(classes.select("first.row").distinct().union(alone).toDF("__row"))
    return join_dimension(stored, kept, "__row", n_rows=kept.count()).select(documents.columns)
