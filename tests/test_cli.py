"""The command-line runner."""

from __future__ import annotations

import os

from conftest import sf_dir
from itinera.__main__ import job_table, main


def test_lists_every_job():
    table = job_table()
    assert {"compute_narratives", "train_vae", "streaming_tour_clicks", "scan_merged_tour_views"} <= set(table)
    assert "vae_inputs" not in table


def test_runs_a_job_and_writes_it(spark, scratch_dir):
    out = os.path.join(scratch_dir, "vocab")
    assert main(["run", "build_vocabulary", "--data", sf_dir("sf0.01"), "--out", out,
                 "--set", "min_visitors_per_tour=200"]) == 0
    assert spark.read.parquet(out).count() > 0
