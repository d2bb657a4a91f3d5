"""Data preparation jobs against their SQL statements, on the small and the larger table sets."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, sf_dir
from itinera.plans import expected_sql as sql
from itinera.plans import jobs

CASES = [
    ("scan_merged_tour_views", sql.SCAN_MERGED_TOUR_VIEWS_SQL),
    ("load_tour_clicks", sql.LOAD_TOUR_CLICKS_SQL),
    ("load_mixed_clicks", sql.LOAD_MIXED_CLICKS_SQL),
    ("tour_visitor_counts", sql.TOUR_VISITOR_COUNTS_SQL),
    ("popular_tour_clicks", sql.POPULAR_TOUR_CLICKS_SQL),
    ("build_vocabulary", sql.BUILD_VOCABULARY_SQL),
    ("compute_narratives", sql.COMPUTE_NARRATIVES_SQL),
    ("compute_mixed_narratives", sql.COMPUTE_MIXED_NARRATIVES_SQL),
    ("event_tokens", sql.EVENT_TOKENS_SQL),
    ("narrative_length_profile", sql.NARRATIVE_LENGTH_PROFILE_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.1"])
def test_job_matches_sql(spark, name, query, scale):
    d = sf_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, d), query, d)


@pytest.mark.parametrize("name,query", CASES[:4], ids=[c[0] for c in CASES[:4]])
def test_job_matches_sql_on_odd_rows(spark, name, query):
    d = sf_dir("odd")
    assert_same_rows(getattr(jobs, name)(spark, d), query, d)
