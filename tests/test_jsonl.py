"""JSON Lines outputs read back with declared schemas."""

from __future__ import annotations

import os

from itinera.schemas import NARRATIVE_SCHEMA
from itinera.sources.jsonl import read_jsonl, write_jsonl


def test_round_trip_keeps_nulls_order_and_types(spark, scratch_dir):
    # Sessions, visitors and tokens made up for the test.
    rows = [
        (None, "en-US", None, "s1", [(2, None, None, "ActivityDetailPageRequest"), (1, None, None, "x")], ["t2", "t1"]),
        ("web", None, "v2", "s2", [(None, 7, "City", "DestinationPageRequest")], ["city;l7"]),
    ]
    df = spark.createDataFrame(rows, NARRATIVE_SCHEMA)
    path = os.path.join(scratch_dir, "narratives")
    write_jsonl(df, path)
    with open(os.path.join(path, "notes.txt"), "w") as fh:
        fh.write("not json\n")  # a stray file that the reader must skip
    back = read_jsonl(spark, path, NARRATIVE_SCHEMA)
    assert back.schema == NARRATIVE_SCHEMA
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_empty_set_reads_back_with_all_columns(spark, scratch_dir):
    path = os.path.join(scratch_dir, "empty")
    write_jsonl(spark.createDataFrame([], NARRATIVE_SCHEMA), path)
    back = read_jsonl(spark, path, NARRATIVE_SCHEMA)
    assert back.count() == 0 and back.columns == NARRATIVE_SCHEMA.fieldNames()


def test_rewrite_replaces_whole_output(spark, scratch_dir):
    path = os.path.join(scratch_dir, "twice")
    write_jsonl(spark.createDataFrame([("t1", 1), ("t2", 2)], "tour_token string, tour_index int"), path)
    write_jsonl(spark.createDataFrame([("t9", 1)], "tour_token string, tour_index int"), path)
    from itinera.schemas import VOCABULARY_SCHEMA

    assert [tuple(r) for r in read_jsonl(spark, path, VOCABULARY_SCHEMA).collect()] == [("t9", 1)]
