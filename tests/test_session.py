"""Session helpers: shared folders and input-based sizing."""

from __future__ import annotations

import os

import pytest
from conftest import sf_dir
from itinera.config import JobParams
from itinera.plans import jobs
from itinera.session import checkpoint_dir, cut_lineage, input_bytes, output_dir, temporary_tables, tune_for_input


def test_folders_below_the_configured_roots(spark):
    assert checkpoint_dir(spark).endswith("checkpoints")
    assert output_dir(spark, "a", "b").endswith("/outputs/a/b")


def test_tuning_sizes_from_input(spark):
    paths = [os.path.join(sf_dir("sf0.1"), "tour_page_views.parquet")]
    assert input_bytes(spark, paths) == os.path.getsize(paths[0])
    keys = ["spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes",
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.streaming.stateStore.providerClass"]
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        settings = tune_for_input(spark, paths, target_partition_bytes=1024 * 1024)
        assert int(settings["spark.sql.shuffle.partitions"]) >= 200
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(1024 * 1024)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def stored_tables(spark):
    return set(os.listdir(f"{checkpoint_dir(spark)}/itinera-tables"))


def test_temporary_tables_go_with_their_block(spark):
    kept = cut_lineage(spark.range(3))
    before = stored_tables(spark)
    with pytest.raises(ZeroDivisionError), temporary_tables():
        cut_lineage(spark.range(4))
        with temporary_tables():
            cut_lineage(spark.range(5))
        assert len(stored_tables(spark) - before) == 1
        1 / 0
    assert stored_tables(spark) == before and kept.count() == 3


def test_dataset_job_leaves_no_intermediate_table(spark):
    cut_lineage(spark.range(1))
    before = stored_tables(spark)
    params = jobs.with_dataset(JobParams(), min_visitors_per_tour=40, min_narrative_size=5)
    assert jobs.prepare_dataset(spark, sf_dir("sf0.01"), params).count() > 0
    assert jobs.build_vocabulary(spark, sf_dir("sf0.01"), params).count() > 0
    assert stored_tables(spark) == before
