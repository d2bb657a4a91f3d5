"""Dense, gap-free numbering of a table in key order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the key and sorted inside each
partition; a row's number is its position in its partition plus the number of
rows in all earlier partitions. The per-partition counts form a table with one
row per partition, which is the only thing broadcast. The partitioned rows are
checkpointed first, so both passes see the same layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itinera.session import cut_lineage


def dense_index(df: DataFrame, order_col: str, index_col: str, start: int = 1) -> DataFrame:
    """Add ``index_col`` = start, start+1, ... in ascending ``order_col`` (values must be distinct)."""
    ranged = (
        df.repartitionByRange(order_col)
        .sortWithinPartitions(order_col)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    ranged = cut_lineage(ranged)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = ranged.join(F.broadcast(offsets.select("_part", "_first", "_offset")), "_part")
    return numbered.withColumn(
        index_col, (F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(start)).cast("int")
    ).drop("_part", "_pos", "_first", "_offset")
