"""Tables kept as a log of batches, with snapshots that fold older batches.

Each batch of a streaming job writes only what it changed, to a folder named by
its number; a replayed batch replaces its own folder. Reading merges the newest
snapshot with the batches after it. What merging means belongs to the table:
adding up counts, uniting sketches, or taking the latest row of each key.

:meth:`BatchLog.fold` writes a new snapshot once the later batches hold as many
bytes as the last one, so a row is rewritten a number of times that grows with
the logarithm of the table, not with the number of batches. Folders behind the
newest snapshot are never deleted, because results returned earlier may still
read them; they can be removed once nobody does.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itinera.session import input_bytes, path_exists

BATCH = "_batch"


@dataclass(frozen=True)
class BatchLog:
    """``merge`` turns logged rows, which carry their batch number in ``_batch``, into the current table."""

    spark: SparkSession
    path: str
    schema: T.StructType
    merge: Callable[[DataFrame], DataFrame]
    # Batches that are always left unfolded, so that short logs are never rewritten.
    min_batches: int = 8

    def _complete(self, kind: str) -> list[int]:
        """Numbers of the completely written folders of a kind, ascending."""
        root = f"{self.path}/{kind}"
        if not path_exists(self.spark, root):
            return []
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in fs.listStatus(hpath)]
        return sorted(int(n) for n in names if n.isdigit() and path_exists(self.spark, f"{root}/{n}/_SUCCESS"))

    def _current(self) -> tuple[list[str], list[int]]:
        """The newest snapshot, if any, and the batches after it."""
        snapshots = self._complete("snapshots")
        last = snapshots[-1] if snapshots else -1
        later = [b for b in self._complete("batches") if b > last]
        return [f"{self.path}/snapshots/{s}" for s in snapshots[-1:]], later

    def _batch_paths(self, batches: list[int]) -> list[str]:
        return [f"{self.path}/batches/{b}" for b in batches]

    def next_batch(self) -> int:
        """A number above all batches so far, for logs that no stream numbers."""
        return max(self._complete("batches"), default=-1) + 1

    def write(self, rows: DataFrame, batch_id: int) -> None:
        out = rows.select(*self.schema.fieldNames(), F.lit(batch_id).cast("bigint").alias(BATCH))
        out.write.mode("overwrite").parquet(f"{self.path}/batches/{batch_id}")

    def rows(self) -> DataFrame:
        """All logged rows that the current table is made of."""
        snapshot, later = self._current()
        schema = T.StructType([*self.schema.fields, T.StructField(BATCH, T.LongType())])
        paths = snapshot + self._batch_paths(later)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def table(self) -> DataFrame:
        """The current table."""
        return self.merge(self.rows()).select(*self.schema.fieldNames())

    def fold(self) -> bool:
        """Write a new snapshot if the later batches are many and as large as the last one."""
        snapshot, later = self._current()
        if len(later) < self.min_batches:
            return False
        if snapshot and input_bytes(self.spark, self._batch_paths(later)) < input_bytes(self.spark, snapshot):
            return False
        last = later[-1]
        folded = self.table().withColumn(BATCH, F.lit(last).cast("bigint"))
        folded.write.mode("overwrite").parquet(f"{self.path}/snapshots/{last}")
        return True
