"""Jobs on the trained model, weights carried over to another vocabulary, and tours viewed together."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import assert_same_rows, sf_dir

from itinera.config import JobParams
from itinera.models.vae.training import TrainParams
from itinera.operators.cooccurrence import viewed_together
from itinera.plans import expected_sql as sql
from itinera.plans import jobs, vae_jobs
from itinera.sources.versions import current_version

PARAMS = jobs.with_dataset(JobParams(), min_visitors_per_tour=40, min_narrative_size=5, test_ratio=0.3)
TRAINING = TrainParams(epochs=2)
KEYS = ("platform", "locale_code", "visitor_id", "session_id")


def by_session(rows):
    found = {}
    for r in rows:
        found.setdefault(tuple(r[k] for k in KEYS), []).append(r)
    return found


def test_tours_viewed_together_match_sql(spark):
    assert_same_rows(jobs.tours_viewed_together(spark, sf_dir("sf0.01")), sql.TOURS_VIEWED_TOGETHER_SQL, sf_dir("sf0.01"))


def test_views_without_session_and_repeats_count_for_nothing(spark):
    # Made-up clicks: two sessions share tours 1 and 2, one click has no session.
    rows = [("web", None, "v", "s", 1), ("web", None, "v", "s", 2), ("web", None, "v", "s", 2), ("ios", None, "v", "s", 2),
            ("ios", None, "v", "s", 1), ("ios", None, "v", "s", 3), ("web", None, "v", None, 1), ("web", None, "v", None, 4)]
    clicks = spark.createDataFrame(rows, "platform string, locale_code string, visitor_id string, session_id string, tour_id long")
    found = sorted(map(tuple, viewed_together(clicks, 1).collect()))
    assert found == [(1, 1, 2, 2), (2, 1, 1, 2), (3, 1, 1, 1)]
    assert viewed_together(clicks.limit(0)).count() == 0


@pytest.mark.parametrize("min_visitors", [100, 10**9])
def test_carried_over_weights_match_sql(spark, min_visitors):
    params = jobs.with_dataset(JobParams(), min_visitors_per_tour=min_visitors)
    d = sf_dir("sf0.1")
    assert_same_rows(vae_jobs.carry_over_vae_weights(spark, d, params), sql.carry_over_vae_weights_sql(min_visitors), d)


def test_equal_vocabularies_keep_all_weights(spark):
    dates = ("2024-03-01", "2024-04-30")
    d = sf_dir("sf0.01")
    kept = vae_jobs.carry_over_vae_weights(spark, d, PARAMS, dates, dates)
    assert sorted(kept.collect()) == sorted(vae_jobs.vae_init_weights(spark, d, PARAMS).collect())


def test_recommendations_are_new_to_the_session_and_ranked(spark):
    d = sf_dir("sf0.01")
    size = jobs.build_vocabulary(spark, d, PARAMS).count()
    seen = {k: set(r[0]["narrative"]) for k, r in by_session(jobs.compute_narratives(spark, d, PARAMS).collect()).items()}
    found = by_session(vae_jobs.recommend_unseen_tours(spark, d, PARAMS, TRAINING).collect())
    assert size > 10 and seen
    for key, tours in seen.items():
        rows = sorted(found.get(key, []), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, min(10, size - len(tours)) + 1))
        assert not tours & {r["tour_token"] for r in rows}
        assert [r["p"] for r in rows] == sorted((r["p"] for r in rows), reverse=True)


def test_evaluation_uses_the_saved_weights(spark, monkeypatch):
    d = sf_dir("sf0.01")
    vae_jobs.train_vae(spark, d, PARAMS, TRAINING)
    monkeypatch.delattr(vae_jobs, "_train")
    rows = vae_jobs.evaluate_trained_vae(spark, d, PARAMS, TRAINING).collect()
    assert {r["side"] for r in rows} == {"train", "test"}
    for r in rows:
        assert r["n_actual"] >= 1 and r["n_hits"] <= min(r["n_actual"], r["n_predicted"])
        assert r["recall"] == pytest.approx(r["n_hits"] / r["n_actual"])
        assert r["precision"] == pytest.approx(r["n_hits"] / r["n_predicted"] if r["n_predicted"] else 0)


def test_early_stopping_with_real_validation_sessions(spark):
    d = sf_dir("sf0.01")
    for epochs in (3, 2):
        history = vae_jobs.train_vae_early_stopping(spark, d, PARAMS, TrainParams(epochs=epochs, patience=10)).collect()
        assert sorted(r["epoch"] for r in history) == list(range(1, epochs + 1))
        best = sorted(history, key=lambda r: (-r["recall"], r["epoch"]))[:2]
        assert {r["epoch"] for r in history if r["saved"]} == {r["epoch"] for r in best}


def test_tour_embeddings_come_from_the_best_saved_model_and_the_named_table(spark, monkeypatch):
    d = sf_dir("sf0.01")
    jobs.clean_content_embeddings(spark, d, PARAMS).write.mode("overwrite").saveAsTable("described_tours")
    vectors = {r["tour_id"]: r["description_embeddings"] for r in spark.table("described_tours").collect()}
    folders = []
    own = vae_jobs._trained_dir
    monkeypatch.setattr(vae_jobs, "_trained_dir", lambda *a: folders.append(own(*a)) or folders[-1])
    monkeypatch.delattr(vae_jobs, "clean_tour_content")
    found = {r["tour_id"]: r for r in vae_jobs.learn_tour_embeddings(spark, d, PARAMS, TRAINING, "described_tours").collect()}
    index = {int(r["tour_token"][1:]): r["tour_index"] for r in jobs.build_vocabulary(spark, d, PARAMS).collect()}
    assert found.keys() == vectors.keys() and index
    assert all(r["tour_index"] == index.get(tour) for tour, r in found.items())
    layer = sorted(spark.read.parquet(current_version(spark, f"{folders[0]}/weights")).filter("layer = 1").collect(), key=lambda r: r["row"])
    w, b = np.asarray([r["weights"] for r in layer]), np.asarray([r["bias"] for r in layer])
    for tour, r in found.items():
        assert np.allclose(r["embedding"], w @ np.asarray(vectors[tour], float) + b, rtol=1e-6, atol=1e-9)
    epochs = spark.read.parquet(current_version(spark, f"{folders[0]}/epochs")).collect()
    assert len(epochs) == 2 and all(r["mean_loss"] > 0 for r in epochs)


def test_no_training_session_gives_no_tour_embeddings(spark):
    assert vae_jobs.learn_tour_embeddings(spark, sf_dir("sf0.001")).count() == 0
