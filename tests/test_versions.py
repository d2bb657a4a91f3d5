"""Versioned outputs: reruns keep what earlier results read, and stopped runs change nothing."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest

from fixtures import ts, write_tables
from itinera.config import JobParams
from itinera.plans import jobs
from itinera.plans.dataset import PreparedDataset, prepare_dataset
from itinera.sources.layout import TableLayout
from itinera.sources.versions import current_version, new_version, save_version

PARAMS = jobs.with_dataset(JobParams(), start_date="2024-01-01", end_date="2024-01-03", min_visitors_per_tour=2,
                           min_narrative_size=2, test_ratio=0.0)


def test_earlier_results_outlive_reruns(spark, scratch_dir):
    root = os.path.join(scratch_dir, "table")
    assert current_version(spark, root) is None
    results = [save_version(spark.range(n), root) for n in range(12)]
    assert [r.count() for r in results] == list(range(12))
    assert spark.read.parquet(current_version(spark, root)).count() == 11


def test_stopped_run_leaves_the_version_before_it(spark, scratch_dir):
    root = os.path.join(scratch_dir, "table")
    save_version(spark.range(3), root)
    with pytest.raises(RuntimeError):
        with new_version(spark, root) as folder:
            spark.range(5).write.parquet(folder)
            raise RuntimeError("stopped")
    assert spark.read.parquet(current_version(spark, root)).count() == 3
    assert save_version(spark.range(7), root).count() == 7
    assert spark.read.parquet(current_version(spark, root)).count() == 7


def test_dataset_versions(spark, scratch_dir):
    layout, out_dir = TableLayout(write_tables(spark, os.path.join(scratch_dir, "in"))), os.path.join(scratch_dir, "out")
    assert PreparedDataset.current(spark, out_dir) is None
    first = prepare_dataset(spark, layout, out_dir, PARAMS.dataset)
    vocabulary = first.vocabulary(spark)
    second = prepare_dataset(spark, layout, out_dir, PARAMS.dataset)
    assert first != second == PreparedDataset.current(spark, out_dir)
    assert vocabulary.count() == second.vocabulary(spark).count() > 0


def test_each_side_has_a_folder(spark, scratch_dir):
    data = write_tables(spark, os.path.join(scratch_dir, "in"))
    narratives = jobs.train_test_narratives(spark, data, PARAMS)
    assert {r["side"] for r in narratives.collect()} == {"train"}
    folder = os.path.dirname(os.path.dirname(narratives.inputFiles()[0])).removeprefix("file:")
    assert {"side=train", "side=test"} <= set(os.listdir("/" + folder.lstrip("/")))


def test_content_is_cleaned_again_only_for_new_vectors(spark, scratch_dir):
    data = write_tables(spark, os.path.join(scratch_dir, "in"))
    params = replace(PARAMS, content=replace(PARAMS.content, dimension=2))
    clean = jobs.clean_content_embeddings(spark, data, params)
    assert sorted(r["tour_id"] for r in clean.collect()) == [2, 10, 99]
    kept = jobs.clean_tour_content(spark, data, params)
    assert sorted(kept.inputFiles()) == sorted(clean.inputFiles())
    spark.createDataFrame([(5, [0.5, 0.5], "enc-v3", ts("2024-01-02 00:00"))], kept.schema).write.mode("append").parquet(
        os.path.join(data, "tour_content_embeddings.parquet"))
    assert sorted(r["tour_id"] for r in jobs.clean_tour_content(spark, data, params).collect()) == [2, 5, 10, 99]
