"""JSON Lines outputs and their read-back with declared schemas.

Outputs are replaced whole (``overwrite``), so rerunning a job after a stop
leaves exactly one complete copy. Reading back applies the declared schema
rather than inferring one: inference drops fields that are NULL in every row and
gives an empty folder no columns at all. Only files whose names contain
``.json`` are read, so markers and stray files in the folder are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

JSON_FILES = "*.json*"


def write_jsonl(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)
    return path


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("pathGlobFilter", JSON_FILES).json(path)
