"""VAE weight and content-layer jobs against their SQL statements."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, sf_dir
from itinera.plans import expected_sql as sql
from itinera.plans import vae_jobs


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_init_weights_match_sql(spark, scale):
    assert_same_rows(vae_jobs.vae_init_weights(spark, sf_dir(scale)), sql.VAE_INIT_WEIGHTS_SQL, sf_dir(scale), 9)


def test_item_projection_matches_sql(spark):
    d = sf_dir("sf0.1")
    assert_same_rows(vae_jobs.vae_item_projection(spark, d), sql.VAE_ITEM_PROJECTION_SQL, d, 9)


def test_encoder_input_matches_sql(spark):
    d = sf_dir("sf0.1")
    assert_same_rows(vae_jobs.vae_encoder_input(spark, d), sql.VAE_ENCODER_INPUT_SQL, d, 9)


def test_loss_matches_sql(spark):
    d = sf_dir("sf0.1")
    assert_same_rows(vae_jobs.vae_loss(spark, d), sql.VAE_LOSS_SQL, d, 6)


def test_reconstruct_and_metrics_match_sql(spark):
    d = sf_dir("sf0.1")
    assert_same_rows(vae_jobs.vae_reconstruct(spark, d), sql.VAE_RECONSTRUCT_SQL, d, 6)
    assert_same_rows(vae_jobs.vae_precision_recall(spark, d), sql.VAE_PRECISION_RECALL_SQL, d, 9)


def test_encode_and_recommendations_match_sql(spark):
    d = sf_dir("sf0.1")
    assert_same_rows(vae_jobs.vae_encode(spark, d), sql.VAE_ENCODE_SQL, d, 9)
    assert_same_rows(vae_jobs.vae_top_k_recommendations(spark, d), sql.VAE_TOP_K_RECOMMENDATIONS_SQL, d, 6)
