"""Streaming jobs: results equal the batch jobs however the files arrive, and restarts count nothing twice."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import canon, sf_dir
from fixtures import view
from itinera.config import DatasetParams
from itinera.operators.narratives import compute_narratives
from itinera.operators.popularity import attach_popularity, merged_visitor_counts, tour_visitor_counts
from itinera.schemas import TOUR_VIEW_SCHEMA
from itinera.sources.views import load_tour_clicks
from itinera.streaming.batch_log import BatchLog
from itinera.streaming.jobs import (
    ingest_clicks,
    maintain_daily_sketches,
    maintain_narratives,
    maintain_visitor_counts,
)

PARAMS = DatasetParams(min_visitors_per_tour=60, min_narrative_size=5)


def split_source(spark, folder, parts=4):
    """Copy the sf0.01 tour views into several files per table, in two arrival waves."""
    src = sf_dir("sf0.01")
    waves = [os.path.join(folder, "wave1"), os.path.join(folder, "wave2")]
    for name in ("tour_page_views", "tour_page_views_legacy"):
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet")).repartition(parts)
        halves = df.randomSplit([0.5, 0.5], seed=3)
        for wave, half in zip(waves, halves):
            half.write.parquet(os.path.join(wave, name))
    return waves


def stage(folder, wave, names=("tour_page_views", "tour_page_views_legacy")):
    """Move one wave's files into the watched folders (as an upstream writer would)."""
    for name in names:
        target = os.path.join(folder, "live", name)
        os.makedirs(target, exist_ok=True)
        src = os.path.join(wave, name)
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(target, f"{os.path.basename(wave)}-{f}"))
    return [os.path.join(folder, "live", n) for n in names]


def test_streams_resume_without_loss_or_repeats(spark, scratch_dir):
    waves = split_source(spark, scratch_dir)
    paths = stage(scratch_dir, waves[0])
    out = os.path.join(scratch_dir, "out")
    ingest_clicks(spark, paths, PARAMS, f"{out}/clicks", f"{out}/clicks_cp", max_files_per_trigger=2)
    maintain_visitor_counts(spark, paths, PARAMS, f"{out}/counts", f"{out}/counts_cp", max_files_per_trigger=2)
    maintain_narratives(spark, paths, PARAMS, f"{out}/narr", f"{out}/narr_cp", max_files_per_trigger=3)
    stage(scratch_dir, waves[1])
    clicks = ingest_clicks(spark, paths, PARAMS, f"{out}/clicks", f"{out}/clicks_cp", max_files_per_trigger=2)
    counts = maintain_visitor_counts(spark, paths, PARAMS, f"{out}/counts", f"{out}/counts_cp", max_files_per_trigger=2)
    narratives = maintain_narratives(spark, paths, PARAMS, f"{out}/narr", f"{out}/narr_cp", max_files_per_trigger=3)
    again = ingest_clicks(spark, paths, PARAMS, f"{out}/clicks", f"{out}/clicks_cp")

    src = sf_dir("sf0.01")
    batch = load_tour_clicks(spark, [os.path.join(src, "tour_page_views.parquet"),
                                     os.path.join(src, "tour_page_views_legacy.parquet")], PARAMS)
    assert canon(clicks.collect()) == canon(batch.collect())
    assert again.count() == batch.count()
    assert canon(counts.collect()) == canon(tour_visitor_counts(batch, PARAMS.min_visitors_per_tour).collect())
    popular = attach_popularity(batch, PARAMS.min_visitors_per_tour).drop("n_visitors")
    want = compute_narratives(popular, PARAMS.min_narrative_size)
    assert want.count() > 0
    assert canon(narratives.collect()) == canon(want.collect())


def write_views(spark, folder, name, rows):
    """Add one file of made-up views to the watched folder."""
    part = os.path.join(folder, f"new-{name}")
    spark.createDataFrame(rows, TOUR_VIEW_SCHEMA).coalesce(1).write.parquet(part)
    live = os.path.join(folder, "live")
    os.makedirs(live, exist_ok=True)
    for f in os.listdir(part):
        if f.endswith(".parquet"):
            os.link(os.path.join(part, f), os.path.join(live, f"{name}-{f}"))
    return [live]


def test_new_file_touches_its_sessions_and_those_of_risen_tours(spark, scratch_dir):
    params = DatasetParams(start_date="2024-01-01", end_date="2024-01-31", min_visitors_per_tour=2, min_narrative_size=1)
    first = [
        view("a", "2024-01-01 10:00", "v1", "s1", 1),
        view("b", "2024-01-01 10:01", "v2", "s2", 1),
        view("c", "2024-01-01 10:02", "v1", "s1", 2),
        view("d", "2024-01-01 10:03", "v3", "s3", 2, platform=None),
        view("e", "2024-01-01 10:04", "v4", "s4", 3),
        view("f", "2024-01-01 10:05", None, "s5", 3),
        view("g", "2024-01-01 10:05", "v2", "s2", 1),
    ]
    # Tour 3 becomes popular; only s6 has new views.
    second = [view("h", "2024-01-02 10:00", "v6", "s6", 3), view("i", "2024-01-02 10:01", "v6", "s6", 9)]
    store, checkpoint = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "checkpoint")

    def run():
        live = os.path.join(scratch_dir, "live")
        got = maintain_narratives(spark, [live], params, store, checkpoint)
        clicks = load_tour_clicks(spark, live, params)
        popular = attach_popularity(clicks, params.min_visitors_per_tour).drop("n_visitors")
        assert canon(got.collect()) == canon(compute_narratives(popular, params.min_narrative_size).collect())
        return {r["session_id"]: r["narrative"] for r in got.collect()}

    write_views(spark, scratch_dir, "first", first)
    assert run() == {"s1": ["t1", "t2"], "s2": ["t1", "t1"], "s3": ["t2"]}
    write_views(spark, scratch_dir, "second", second)
    assert run() == {"s1": ["t1", "t2"], "s2": ["t1", "t1"], "s3": ["t2"], "s4": ["t3"], "s5": ["t3"], "s6": ["t3"]}
    batches = os.path.join(store, "narratives", "batches")
    renewed = spark.read.parquet(os.path.join(batches, max(os.listdir(batches), key=int)))
    assert {r["session_id"] for r in renewed.collect()} == {"s4", "s5", "s6"}
    # Nothing new: nothing is renewed.
    n_batches = len(os.listdir(batches))
    assert len(run()) == 6 and len(os.listdir(batches)) == n_batches


def test_second_run_reads_only_the_new_file(spark, scratch_dir):
    params = DatasetParams(start_date="2024-01-01", end_date="2024-01-31", min_visitors_per_tour=2)
    out = os.path.join(scratch_dir, "out")
    paths = write_views(spark, scratch_dir, "one", [view("a", "2024-01-01 10:00", f"v{i}", "s", 1) for i in range(40)])
    maintain_daily_sketches(spark, paths, params, f"{out}/sketches", f"{out}/sketches_cp")
    maintain_visitor_counts(spark, paths, params, f"{out}/counts", f"{out}/counts_cp")
    more = [view("b", "2024-01-01 11:00", "v1", "s", 1), view("c", "2024-01-02 10:00", "new", "s", 1),
            view("d", "2024-01-02 10:00", None, "s", 7)]
    write_views(spark, scratch_dir, "two", more)
    sketches = maintain_daily_sketches(spark, paths, params, f"{out}/sketches", f"{out}/sketches_cp")
    counts = maintain_visitor_counts(spark, paths, params, f"{out}/counts", f"{out}/counts_cp")
    assert canon(counts.collect()) == [(1, 41, 42, True), (7, 0, 1, False)]
    assert canon(merged_visitor_counts(sketches).collect()) == [(1, 41, 42), (7, 0, 1)]
    assert sketches.count() == 3
    added = spark.read.parquet(f"{out}/counts/batches/1").drop("_batch")
    assert canon(added.collect()) == [(1, 1, 2), (7, 0, 1)]
    assert canon(spark.read.parquet(f"{out}/sketches/batches/1").select("tour_id", "n_views").collect()) == [
        (1, 1), (1, 1), (7, 1)]


def test_folding_a_log_keeps_its_table(spark, scratch_dir):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("n", T.LongType())])
    log = BatchLog(spark, os.path.join(scratch_dir, "log"), schema,
                   lambda rows: rows.groupBy("k").agg(F.max_by("n", "_batch").alias("n")), min_batches=3)
    assert log.table().collect() == [] and not log.fold()
    want = {}
    folds = 0
    for batch in range(12):
        rows = [(k, 100 * batch + k) for k in range(batch % 4, 12, 3)]
        want |= dict(rows)
        log.write(spark.createDataFrame(rows, schema), batch)
        folds += log.fold()
        assert dict(map(tuple, log.table().collect())) == want
    assert 1 < folds < 5
    # A batch that was cut off while it was written is not read.
    spark.createDataFrame([(1, -1)], schema).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{log.path}/batches/12")
    assert dict(map(tuple, log.table().collect())) == want
