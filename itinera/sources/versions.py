"""Outputs that are replaced without touching the files of earlier runs.

Each run writes a folder of its own below the output's root. The newest complete
folder is the current version. A run that stops half-way leaves the version
before it current, and a result that was returned earlier goes on reading its own
files. Older folders are never deleted here; they can be removed once nobody
reads them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Written last into a version's folder.
COMPLETE = "_COMPLETE"


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _versions(spark: SparkSession, root: str) -> list[str]:
    """Names of all version folders, complete or not, oldest first."""
    fs, hpath = _file_system(spark, root)
    names = [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return sorted(name for name in names if name.startswith("v"))


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete version below ``root``, or None."""
    for name in reversed(_versions(spark, root)):
        fs, marker = _file_system(spark, f"{root}/{name}/{COMPLETE}")
        if fs.exists(marker):
            return f"{root}/{name}"
    return None


@contextmanager
def new_version(spark: SparkSession, root: str) -> Iterator[str]:
    """A folder, not yet made, for the outputs of one run; it becomes current when the block ends without an error."""
    names = _versions(spark, root)
    number = int(names[-1][1:9]) + 1 if names else 0
    folder = f"{root}/v{number:08d}-{uuid.uuid4().hex[:8]}"
    yield folder
    fs, marker = _file_system(spark, f"{folder}/{COMPLETE}")
    fs.create(marker).close()


def save_version(df: DataFrame, root: str, schema: T.StructType | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the new current version below ``root`` and return what was written."""
    spark = df.sparkSession
    with new_version(spark, root) as folder:
        df.write.partitionBy(*partition_by).parquet(folder)
    return spark.read.schema(schema or df.schema).parquet(folder)
