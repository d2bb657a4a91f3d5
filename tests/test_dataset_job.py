"""The full dataset job: its outputs, the split laws and the report, on lowered thresholds."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import sf_dir
from itinera.config import DatasetParams
from itinera.plans.dataset import prepare_dataset
from itinera.sources.layout import TableLayout

PARAMS = DatasetParams(min_visitors_per_tour=100, min_narrative_size=5, test_ratio=0.3)


def is_subsequence(part, whole):
    it = iter(whole)
    return all(tok in it for tok in part)


def test_outputs_and_laws(spark, scratch_dir):
    out_dir = os.path.join(scratch_dir, "dataset")
    out = prepare_dataset(spark, TableLayout(sf_dir("sf0.01")), out_dir, PARAMS)
    prepare_dataset(spark, TableLayout(sf_dir("sf0.01")), out_dir, PARAMS)  # a rerun replaces every output
    vocab = out.vocabulary(spark).collect()
    assert sorted(r["tour_index"] for r in vocab) == list(range(1, len(vocab) + 1))
    everything = {tuple(r[:4]): r["narrative"] for r in out.all_narratives(spark).collect()}
    split = out.split_narratives(spark).collect()
    assert everything and split
    sides = {}
    for r in split:
        key = tuple(r[k] for k in ("platform", "locale_code", "visitor_id", "session_id"))
        assert key not in sides, "a session on both sides"
        sides[key] = r["side"]
        assert len(r["narrative"]) >= 5
        assert is_subsequence(r["narrative"], everything[key])
    by_side = {s: out.side_narratives(spark, s) for s in ("train", "test")}
    train_v = {r[0] for r in by_side["train"].select("visitor_id").distinct().collect()}
    test_v = {r[0] for r in by_side["test"].select("visitor_id").distinct().collect()}
    assert not train_v & test_v
    tours = {s: {r[0] for r in df.select(F.explode("events.tour_id")).distinct().collect()} for s, df in by_side.items()}
    assert not tours["train"] & tours["test"]
    report = spark.read.json(out.report_path).first()
    assert report["n_all_narratives"] == len(everything)
    assert report["vocabulary_size"] == len(vocab) == report["n_popular_tours"]
    assert report["n_train_narratives"] + report["n_test_narratives"] == len(split) <= len(everything)
