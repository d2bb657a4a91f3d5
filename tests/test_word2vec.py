"""Word2Vec on planted clusters, and the empty-vocabulary failure."""

from __future__ import annotations

import numpy as np
import pytest

from itinera.config import JobParams, Word2VecParams
from itinera.models.word2vec import EmptyVocabularyError, estimator, fit_word2vec, session_embeddings, token_counts, word_vectors
from itinera.operators.similarity import exact_top_k

KEY = "platform string, locale_code string, visitor_id string, session_id string"


def planted(spark, n_sessions=2000, seed=1):
    """4 clusters of 10 made-up tours; each session draws 12 tokens from one cluster."""
    rng = np.random.default_rng(seed)
    rows = []
    for s in range(n_sessions):
        c = rng.integers(0, 4)
        tokens = [f"t{c * 10 + int(i)}" for i in rng.integers(0, 10, 12)]
        rows.append(("web", "en-US", f"v{s}", f"s{s}", tokens))
    return spark.createDataFrame(rows, f"{KEY}, narrative array<string>")


def test_planted_clusters_are_recovered(spark):
    params = Word2VecParams(vector_size=16, min_count=5, max_iter=3, seed=3)
    model = fit_word2vec(planted(spark), params)
    top = exact_top_k(word_vectors(model), "word", "word", "vector", k=1).collect()
    same = [int(r["item"][1:]) // 10 == int(r["neighbour"][1:]) // 10 for r in top]
    assert len(same) == 40 and np.mean(same) >= 0.95


def test_session_embedding_is_known_sum_over_full_length(spark):
    params = Word2VecParams(vector_size=8, min_count=5, max_iter=1, seed=3)
    narratives = planted(spark, 300)
    model = fit_word2vec(narratives, params)
    vectors = {r["word"]: np.array(r["vector"], dtype=np.float64) for r in word_vectors(model).collect()}
    probe = spark.createDataFrame([("web", "en", "v", "s", ["t1", "t2", "unknown-token"])], f"{KEY}, narrative array<string>")
    got = np.array(session_embeddings(model, probe).first()["embedding"])
    np.testing.assert_allclose(got, (vectors["t1"] + vectors["t2"]) / 3, rtol=1e-6)


def test_token_counts_and_empty_fit(spark):
    narratives = spark.createDataFrame([("web", "en", "v", "s", ["t1", "t1", "t2"])], f"{KEY}, narrative array<string>")
    assert {r["word"]: r["n_occurrences"] for r in token_counts(narratives, 2).collect()} == {"t1": 2}
    with pytest.raises(EmptyVocabularyError):
        fit_word2vec(narratives, Word2VecParams(min_count=20))


def test_same_seed_same_vectors(spark):
    params = Word2VecParams(vector_size=8, min_count=5, max_iter=1, num_partitions=1, seed=5)
    narratives = planted(spark, 200)
    a = {r["word"]: r["vector"] for r in word_vectors(fit_word2vec(narratives, params)).collect()}
    b = {r["word"]: r["vector"] for r in word_vectors(fit_word2vec(narratives, params)).collect()}
    assert a == b


def test_jobs_train_in_several_tasks():
    assert estimator(JobParams().word2vec).getNumPartitions() > 1


def test_later_jobs_use_the_saved_model(spark):
    from conftest import sf_dir
    from itinera.plans import jobs

    d = sf_dir("sf0.1")
    trained = {r["word"]: r["vector"] for r in jobs.train_word2vec(spark, d).collect()}
    exported = {r["word"]: r["vector"] for r in jobs.w2v_tour_vectors(spark, d).collect()}
    assert trained.keys() == exported.keys() and trained
    for word, vec in trained.items():
        np.testing.assert_allclose(exported[word], vec, rtol=1e-6)
