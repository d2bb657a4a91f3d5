"""Tour views as a stream of appended files.

Both view tables are read as file streams with the declared union layout (a
stream cannot merge footers as batch reads do), so legacy rows get NULL
platform and locale, and are unioned into one stream. A table stored as a
folder streams every Parquet file added to it; a table stored as a single file
is streamed from its folder with a file-name filter. Each source records which
files it has consumed in the query's checkpoint, so a restart resumes where
the last committed batch ended.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from itinera.schemas import TOUR_VIEW_SCHEMA


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_location(spark: SparkSession, path: str) -> tuple[str, str]:
    """(folder to watch, file-name filter) for a table path."""
    if _is_directory(spark, path):
        return path, "*.parquet"
    return posixpath.dirname(path.rstrip("/")), posixpath.basename(path.rstrip("/"))


def tour_view_stream(spark: SparkSession, paths: Sequence[str], max_files_per_trigger: int | None = None) -> DataFrame:
    """One stream of the given tour view tables in the union layout."""
    streams = []
    for path in paths:
        folder, pattern = stream_location(spark, path)
        reader = spark.readStream.schema(TOUR_VIEW_SCHEMA).option("pathGlobFilter", pattern)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        streams.append(reader.parquet(folder))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out
