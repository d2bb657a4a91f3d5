"""Page view sources and the flat click table built from them.

Tour views come from two layouts: the current one and a legacy client that
writes no ``header`` and no ``user.locale_code``. Reading both with merged
schemas gives one nested table where the missing fields are NULL. The click
table flattens the envelope to seven columns and adds the payload: ``tour_id``
for tour views, ``location_type`` and ``location_id`` for destination views.

All filters are plain column predicates placed right after the scan, so
Catalyst pushes them into the Parquet reader (row-group skipping on ``date``
and ``tour_id``, partition pruning when the data is partitioned by ``date``)
and prunes the nested envelope to the fields used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.config import DatasetParams
from itinera.schemas import DESTINATION_VIEW_SCHEMA, TOUR_VIEW_SCHEMA


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_tour_views(spark: SparkSession, paths: str | Sequence[str], merge_schema: bool = True) -> DataFrame:
    """Read tour view files whose schemas differ as one nested table.

    With ``merge_schema`` the Parquet footers are merged, as the data asks for;
    without it the declared union layout is applied, which skips the footer
    pass and fills absent fields with NULL just the same.
    """
    reader = spark.read.option("mergeSchema", "true") if merge_schema else spark.read.schema(TOUR_VIEW_SCHEMA)
    return reader.parquet(*_paths(paths))


def read_destination_views(spark: SparkSession, paths: str | Sequence[str], merge_schema: bool = True) -> DataFrame:
    reader = spark.read.option("mergeSchema", "true") if merge_schema else spark.read.schema(DESTINATION_VIEW_SCHEMA)
    return reader.parquet(*_paths(paths))


def _nested(df: DataFrame, struct_name: str, field: str, type_name: str = "string") -> Column:
    """``struct.field``, or a typed NULL when the layout lacks it."""
    dtype = df.schema[struct_name].dataType if struct_name in df.columns else None
    if dtype is not None and field in getattr(dtype, "fieldNames", lambda: [])():
        return F.col(f"{struct_name}.{field}")
    return F.lit(None).cast(type_name)


def envelope_columns(df: DataFrame) -> list[Column]:
    """The seven envelope columns of the click table."""
    return [
        _nested(df, "event_properties", "timestamp", "timestamp_ntz").alias("timestamp"),
        _nested(df, "header", "platform").alias("platform"),
        _nested(df, "user", "visitor_id").alias("visitor_id"),
        _nested(df, "user", "session_id").alias("session_id"),
        _nested(df, "user", "locale_code").alias("locale_code"),
        F.col("date"),
        F.col("event_name"),
    ]


def date_in_range(start_date: str, end_date: str) -> Column:
    """Both ends inclusive."""
    return F.col("date").between(F.lit(start_date).cast("date"), F.lit(end_date).cast("date"))


def flatten_tour_views(views: DataFrame, start_date: str | None, end_date: str | None,
                       keep_columns: Sequence[str] = ()) -> DataFrame:
    """Flat tour clicks: valid ids (not NULL, above 0) inside the date range.

    Location columns are typed NULLs so tour and destination clicks union by
    name. ``keep_columns`` carries raw columns such as ``event_id`` along.
    """
    out = views
    if start_date is not None:
        out = out.filter(date_in_range(start_date, end_date))
    out = out.filter(F.col("tour_id") > 0)
    return out.select(
        *[F.col(c) for c in keep_columns],
        *envelope_columns(views),
        F.col("tour_id").cast("bigint").alias("tour_id"),
        F.lit(None).cast("string").alias("location_type"),
        F.lit(None).cast("bigint").alias("location_id"),
    )


def flatten_destination_views(views: DataFrame, start_date: str | None, end_date: str | None,
                              keep_columns: Sequence[str] = ()) -> DataFrame:
    """Flat destination clicks: type and id present, any id value, any case."""
    out = views
    if start_date is not None:
        out = out.filter(date_in_range(start_date, end_date))
    out = out.filter(F.col("location_type").isNotNull() & F.col("location_id").isNotNull())
    return out.select(
        *[F.col(c) for c in keep_columns],
        *envelope_columns(views),
        F.lit(None).cast("bigint").alias("tour_id"),
        F.col("location_type"),
        F.col("location_id").cast("bigint").alias("location_id"),
    )


def load_tour_clicks(spark: SparkSession, tour_view_paths: str | Sequence[str], params: DatasetParams,
                     keep_columns: Sequence[str] = ()) -> DataFrame:
    """Clean tour clicks for the parameters' date range, repeats kept."""
    views = read_tour_views(spark, tour_view_paths)
    return flatten_tour_views(views, params.start_date, params.end_date, keep_columns)


def load_destination_clicks(spark: SparkSession, destination_paths: str | Sequence[str], params: DatasetParams,
                            keep_columns: Sequence[str] = ()) -> DataFrame:
    views = read_destination_views(spark, destination_paths)
    start = params.start_date if params.filter_location_dates else None
    return flatten_destination_views(views, start, params.end_date, keep_columns)


def load_mixed_clicks(spark: SparkSession, tour_view_paths: str | Sequence[str],
                      destination_paths: str | Sequence[str], params: DatasetParams,
                      keep_columns: Sequence[str] = ()) -> DataFrame:
    """Tour and destination clicks in one table; duplicates stay."""
    tours = load_tour_clicks(spark, tour_view_paths, params, keep_columns)
    places = load_destination_clicks(spark, destination_paths, params, keep_columns)
    return tours.unionByName(places, allowMissingColumns=True)
