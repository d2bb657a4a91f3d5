"""Declared schemas of everything the jobs read back or stream."""

from __future__ import annotations

from pyspark.sql import types as T

ENVELOPE_FIELDS = [
    T.StructField("event_id", T.StringType()),
    T.StructField("event_properties", T.StructType([T.StructField("timestamp", T.TimestampNTZType())])),
    T.StructField("header", T.StructType([T.StructField("platform", T.StringType())])),
    T.StructField(
        "user",
        T.StructType(
            [
                T.StructField("visitor_id", T.StringType()),
                T.StructField("session_id", T.StringType()),
                T.StructField("locale_code", T.StringType()),
            ]
        ),
    ),
    T.StructField("date", T.DateType()),
    T.StructField("event_name", T.StringType()),
]

# Union of the current and legacy tour view layouts.
TOUR_VIEW_SCHEMA = T.StructType(ENVELOPE_FIELDS + [T.StructField("tour_id", T.LongType())])

DESTINATION_VIEW_SCHEMA = T.StructType(
    ENVELOPE_FIELDS
    + [T.StructField("location_type", T.StringType()), T.StructField("location_id", T.LongType())]
)

CLICK_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("platform", T.StringType()),
        T.StructField("visitor_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("locale_code", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("tour_id", T.LongType()),
        T.StructField("location_type", T.StringType()),
        T.StructField("location_id", T.LongType()),
    ]
)

EVENT_STRUCT = T.StructType(
    [
        T.StructField("tour_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("location_type", T.StringType()),
        T.StructField("event_name", T.StringType()),
    ]
)

SESSION_KEY_FIELDS = [
    T.StructField("platform", T.StringType()),
    T.StructField("locale_code", T.StringType()),
    T.StructField("visitor_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
]

NARRATIVE_SCHEMA = T.StructType(
    SESSION_KEY_FIELDS
    + [
        T.StructField("events", T.ArrayType(EVENT_STRUCT)),
        T.StructField("narrative", T.ArrayType(T.StringType())),
    ]
)

VOCABULARY_SCHEMA = T.StructType(
    [T.StructField("tour_token", T.StringType()), T.StructField("tour_index", T.IntegerType())]
)

CONTENT_SCHEMA = T.StructType(
    [
        T.StructField("tour_id", T.LongType()),
        T.StructField("description_embeddings", T.ArrayType(T.FloatType())),
        T.StructField("model_version", T.StringType()),
        T.StructField("computed_at", T.TimestampNTZType()),
    ]
)

WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.IntegerType()),
        T.StructField("row", T.IntegerType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("bias", T.DoubleType()),
    ]
)
