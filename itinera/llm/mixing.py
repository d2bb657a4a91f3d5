"""Mix document sources to target weights, with exact quotas for every output shard.

The mix is planned on sizes alone; texts are never moved for it.

1. *Targets.* Sources share a budget by weight. No source may give more than
   ``max_repeats`` times its size; what it can't give is shared again by weight.
   With sources in order of size per weight, the capped ones come first, so one
   pass of running sums finds the common level.
2. *Blocks.* A source's documents are dealt by hash into blocks of about
   ``block_size``, so that a source holding a third of the corpus is many
   blocks, not one group. Whole passes over a source take every block; what is
   left of its target takes blocks in a seeded random order, and from the last of
   them the documents that fit the rest best.
3. *Shards.* A splitting tree deals the blocks. At each node the blocks of the
   left half of the shards are a multivariate hypergeometric draw from those of
   the node. Every shard thus gets the same number of blocks (give or take one)
   and a random share of each source, and all quotas add up exactly. A leaf
   repeats only the draws on its own path, so leaves are worked out in parallel.
   Each shard's quota is a range of the source's permuted blocks: disjoint from
   all other shards' ranges.
4. *Order.* Within a shard, documents stand in a seeded random order.

Shards hold ``shard_blocks`` blocks each, so there are more of them on larger
corpora, not larger ones. Blocks are ordered and added up in ranges, so that no
task holds all blocks of a source. Only figures per source (name, size, target,
blocks) reach the driver.

Defined results: sizes are words; a null text has size 0 and is never taken;
null sources form one source, the last; rows that share id and source are taken
or left together; an empty table gives an empty mix. All draws depend on ``seed`` and the
documents only, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itinera.session import cut_lineage


def word_count(text: Column) -> Column:
    """Number of maximal runs of characters other than space and tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    """The source as a key that is never null: a null source is the empty string, others follow an equals sign."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """``key``, ``source_size`` and ``target`` from a table of one row per source (``key``, ``source_size``).

    ``weights`` go to the sources in order of name, null last, and repeat.
    """
    place = F.row_number().over(Window.orderBy(F.col("key") == "", "key")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    cap = max_repeats * F.col("source_size")
    # Sources that give all they may come first; the level is what a unit of weight gets when all before are capped.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "key")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))
             ) / F.sum("weight").over(rest)
    return (
        sizes.withColumn("weight", weight).withColumn("level", level)
        .withColumn("common", F.max(F.when(F.col("weight") * F.col("level") < cap, F.col("level"))).over(everything))
        .select("key", "source_size", F.coalesce(F.least(F.col("weight") * F.col("common"), cap), cap)
                .cast("double").alias("target"))
    )


def shard_quotas(blocks: np.ndarray, shard: int, shards: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks of each source that ``shard`` of ``shards`` gets.

    Walks the splitting tree from the root to the shard's leaf. Each node's draw
    is seeded by the node, so all leaves see the same splits.
    """
    first, own = np.zeros(len(blocks), np.int64), blocks.astype(np.int64)
    low, high = 0, shards
    total = int(own.sum())
    while high - low > 1:
        middle = (low + high) // 2
        wanted = total * middle // shards - total * low // shards
        draw = np.random.default_rng([seed, low, high])
        left = draw.multivariate_hypergeometric(own, wanted, method="marginals")
        if shard < middle:
            own, high = left, middle
        else:
            first, own, low = first + left, own - left, middle
    return first, own


def _placed_blocks(blocks: DataFrame, seed: int) -> DataFrame:
    """Add each block's ``place`` in its source's permuted order (from 0), the words ``before`` it and the source's ``row`` length.

    Blocks are cut into ranges of that order; a task adds up one range, and one row per range and source gives the rest.
    """
    ranged = cut_lineage(
        blocks.withColumn("draw", F.xxhash64(F.lit(seed), "block")).repartitionByRange("key", "draw", "block")
        .withColumn("range", F.spark_partition_id()))
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    ranges = Window.partitionBy("key").orderBy("range")
    starts = ranged.groupBy("key", "range").agg(F.count(F.lit(1)).alias("n"), F.sum("words").alias("in_range")).select(
        "key", "range", F.coalesce(F.sum("n").over(earlier(ranges)), F.lit(0)).alias("first"),
        F.coalesce(F.sum("in_range").over(earlier(ranges)), F.lit(0)).alias("words_before"),
        F.sum("n").over(Window.partitionBy("key")).alias("row"))
    inside = Window.partitionBy("key", "range").orderBy("draw", "block")
    return (
        ranged.withColumn("place", F.row_number().over(inside) - 1)
        .withColumn("before", F.coalesce(F.sum("words").over(earlier(inside)), F.lit(0)))
        .join(starts, ["key", "range"])
        .withColumn("place", F.col("place") + F.col("first")).withColumn("before", F.col("before") + F.col("words_before")))


def closest_choice(sizes: list[int], room: int) -> list[bool]:
    """Which sizes add up closest to ``room``. Reachable sums are the bits of one integer per step."""
    limit = (1 << 2 * room + 1) - 1
    reachable = [1]
    for size in sizes:
        reachable.append((reachable[-1] | reachable[-1] << size) & limit if 0 < size <= 2 * room else reachable[-1])
    total = next(t for off in range(room + 1) for t in (room - off, room + off) if reachable[-1] >> t & 1)
    taken = []
    for size, before in zip(reversed(sizes), reversed(reachable[:-1])):
        taken.append(not before >> total & 1)
        total -= size if taken[-1] else 0
    return taken[::-1]


def _fill(documents: pd.DataFrame) -> pd.DataFrame:
    """From one block in random order, the documents that together fit the room left best."""
    documents = documents.sort_values(["draw", "id"], kind="stable")
    return documents.assign(extra=closest_choice(documents["size"].tolist(), round(documents["room"].iloc[0])))


def plan_mix(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_repeats: int = 2,
             shard_blocks: int = 50, block_size: int = 20_000, seed: int = 7, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source") -> DataFrame:
    """``id``, ``key`` (its source), ``size``, ``source_size``, ``target`` and ``shards`` of every document.

    ``shards`` lists the output shards that take the document, once per time it
    is taken; it is empty for documents the mix leaves out.
    """
    spark = documents.sparkSession
    sized = cut_lineage(
        documents.select(F.col(id_col).alias("id"), _source_key(F.col(source_col)).alias("key"),
                         word_count(F.col(text_col)).alias("size"))
        .groupBy("id", "key").agg(F.sum("size").alias("size")))
    # One row per source, small beside the documents; Spark looks at its size before it broadcasts it.
    targets = cut_lineage(source_targets(sized.groupBy("key").agg(F.sum("size").alias("source_size")),
                                         weights, share, max_repeats))
    deal = F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_size))
    dealt = sized.join(targets, "key").withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "id"), deal))

    # How often a source is taken whole, and how far the rest of its target reaches into its permuted blocks.
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    summed = dealt.groupBy("key", "block", "source_size", "target").agg(F.sum("size").alias("words"))
    blocks = cut_lineage(
        _placed_blocks(summed, seed + 1).withColumn("passes", passes)
        .withColumn("room", F.col("target") - F.col("passes") * F.col("source_size") - F.col("before"))
        .withColumn("copies", F.col("passes") + (F.col("room") > 0).cast("int"))
        .select("key", "block", "words", "passes", "room", "place", "row", "copies"))
    quotas = blocks.groupBy("key").agg(F.sum("copies").alias("n")).orderBy("key").collect()
    keys, counts = np.asarray([r.key for r in quotas], object), np.asarray([r.n for r in quotas], np.int64)
    shards = max(1, -(-int(counts.sum()) // shard_blocks))

    def leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"].tolist():
                first, own = shard_quotas(counts, shard, shards, seed)
                within = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
                yield pd.DataFrame({"key": np.repeat(keys, own), "at": np.repeat(first, own) + within, "shard": shard})

    # The copies of a source's blocks stand in a row, pass after pass; each shard has a range of that row.
    copies = F.explode(F.transform(F.sequence(F.lit(1), F.col("copies")), lambda n: (n - 1) * F.col("row") + F.col("place")))
    homes = (
        blocks.filter("copies > 0").select("key", "block", copies.alias("at"))
        .join(spark.range(shards).mapInPandas(leaves, "key string, at long, shard int"), ["key", "at"])
        .groupBy("key", "block").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "shard"))),
                                                 lambda x: x["shard"]).alias("homes")))
    placed = dealt.join(blocks.select("key", "block", "words", "passes", "room").join(homes, ["key", "block"], "left"),
                        ["key", "block"])
    partly = (F.col("room") > 0) & (F.col("room") < F.col("words"))
    columns = ["id", "key", "size", "source_size", "target", "passes", "homes", "room"]
    whole = placed.filter(~partly).select(*columns, (F.col("room") > 0).alias("extra"))
    rows = placed.filter(partly).select(*columns, F.xxhash64(F.lit(seed + 2), "id").alias("draw"))
    # One block per source at most, of about block_size words.
    chosen = rows.groupBy("key").applyInPandas(
        _fill, rows.schema.simpleString().removeprefix("struct<").removesuffix(">") + ",extra:boolean")
    taken = F.col("passes") + F.col("extra").cast("int")
    return whole.unionByName(chosen.select(whole.columns)).select(
        "id", "key", "size", "source_size", "target",
        F.when((F.col("size") > 0) & (taken > 0), F.slice("homes", F.lit(1), taken))
        .otherwise(F.array().cast("array<int>")).alias("shards"))


def mix(documents: DataFrame, id_col: str = "doc_id", source_col: str = "source", seed: int = 7, **options) -> DataFrame:
    """The mixed corpus: the documents' columns, a row for each time a document is taken.

    Rows of an output shard stand together in a seeded random order.
    """
    plan = plan_mix(documents, id_col=id_col, source_col=source_col, seed=seed, **options).select(
        F.col("id").alias("__id"), F.col("key").alias("__key"), F.explode("shards").alias("__shard"))
    here = F.col(id_col).eqNullSafe(F.col("__id")) & (_source_key(F.col(source_col)) == F.col("__key"))
    return (
        documents.join(plan, here).repartition("__shard")
        .sortWithinPartitions("__shard", F.xxhash64(F.lit(seed + 3), F.col("__id"), F.col("__shard")))
        .select(*documents.columns)
    )
