"""Quarantine of raw view rows whose payload cannot form a token.

The tokenizer fails the job on such a row (see :func:`itinera.functions.tokens.event_token`).
A scheduled job should not find out halfway through a run, so this check reads
the raw tables (no date filter, every copy) and lists each failing row with its
reason; the rows can be written aside and the clean remainder tokenized safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tour_payload_failures(views: DataFrame, source: str) -> DataFrame:
    return views.filter(F.col("tour_id").isNull()).select(
        F.lit(source).alias("source"), "event_id", "event_name", "date", F.lit("null_tour_id").alias("reason")
    )


def destination_payload_failures(views: DataFrame, source: str) -> DataFrame:
    reason = F.when(F.col("location_type").isNull(), F.lit("null_location_type")).when(
        F.col("location_id").isNull(), F.lit("null_location_id")
    )
    return views.filter(F.col("location_type").isNull() | F.col("location_id").isNull()).select(
        F.lit(source).alias("source"), "event_id", "event_name", "date", reason.alias("reason")
    )
