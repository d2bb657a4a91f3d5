"""Small hand-built view tables in the raw nested layout.

All ids, sessions and timestamps here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from itinera.schemas import CONTENT_SCHEMA, DESTINATION_VIEW_SCHEMA, TOUR_VIEW_SCHEMA

TOUR = "ActivityDetailPageRequest"
PLACE = "DestinationPageRequest"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def view(event_id, when, visitor, session, tour_id, day=None, platform="web", locale="en-US", name=TOUR):
    stamp = ts(when) if when else None
    date = dt.date.fromisoformat(day) if day else (stamp.date() if stamp else None)
    return (event_id, (stamp,), (platform,), (visitor, session, locale), date, name, tour_id)


def place(event_id, when, visitor, session, loc_type, loc_id, day=None, platform="web", locale="en-US"):
    stamp = ts(when)
    date = dt.date.fromisoformat(day) if day else stamp.date()
    return (event_id, (stamp,), (platform,), (visitor, session, locale), date, PLACE, loc_type, loc_id)


# Golden rows: dates 2024-01-01..2024-01-03, at least 2 visitors per item, at least 2 tokens.
GOLDEN_TOURS = [
    view("e01", "2024-01-01 10:02", "v1", "s1", 10),
    view("e02", "2024-01-01 10:00", "v1", "s1", 2),
    view("e03", "2024-01-01 10:03", "v1", "s1", 10),
    view("e04", "2024-01-01 10:04", "v1", "s1", 7),
    view("e05", "2024-01-03 09:00", "v2", "s2", 2),
    view("e06", "2024-01-03 09:01", "v2", "s2", 30),
    view("e07", "2024-01-02 08:00", "v3", "s3", 30),
    view("e08", "2024-01-02 08:00", "v3", "s3", 10),
    view("e09", "2024-01-02 08:01", "v3", "s3", 0),
    view("e10", "2024-01-02 08:02", "v3", "s3", None),
    view("e11", "2024-01-04 08:00", "v4", "s4", 7),
    view("e12", "2024-01-02 12:00", None, "s5", 7),
    view("e13", "2024-01-02 13:00", "v4", "s6", 2),
]

GOLDEN_PLACES = [
    place("p1", "2024-01-01 10:01", "v1", "s1", "CITY", 7),
    place("p2", "2024-01-01 10:05", "v1", "s1", None, 8),
    place("p3", "2023-12-31 23:00", "v1", "s1", "poi", 9),
]

GOLDEN_CONTENT = [
    (2, [1.0, 0.0], "enc-v3", ts("2024-01-01 00:00")),
    (10, [0.0, 1.0], "enc-v3", ts("2024-01-01 00:00")),
    (99, [1.0, 1.0], "enc-v3", ts("2024-01-01 00:00")),
]


def write_tables(spark, folder: str, tours=GOLDEN_TOURS, places=GOLDEN_PLACES, content=GOLDEN_CONTENT,
                 legacy=()) -> str:
    """Write the rows as the four input tables below ``folder`` and return it."""
    spark.createDataFrame(list(tours), TOUR_VIEW_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "tour_page_views.parquet"))
    legacy_schema = "event_id string, event_properties struct<timestamp: timestamp_ntz>, " \
                    "user struct<visitor_id: string, session_id: string>, date date, event_name string, tour_id bigint"
    spark.createDataFrame(list(legacy), legacy_schema).coalesce(1).write.parquet(
        os.path.join(folder, "tour_page_views_legacy.parquet"))
    spark.createDataFrame(list(places), DESTINATION_VIEW_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, "destination_page_views.parquet"))
    spark.createDataFrame(list(content), CONTENT_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, "tour_content_embeddings.parquet"))
    return folder
