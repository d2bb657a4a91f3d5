"""Tour description vectors, from a catalog table or from files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_content_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Read the content vectors from a catalog table name, or else from a Parquet path.

    Only the columns the jobs use are selected, so the scan reads nothing else.
    """
    if "/" not in source and spark.catalog.tableExists(source):
        table = spark.table(source)
    else:
        table = spark.read.parquet(source)
    return table.select("tour_id", "description_embeddings", "model_version", "computed_at")
