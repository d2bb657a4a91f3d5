"""Content vector, validation, encoding and round-trip jobs against their SQL statements."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, sf_dir
from itinera.plans import expected_sql as sql
from itinera.plans import jobs

CASES = [
    ("validate_event_payloads", sql.VALIDATE_EVENT_PAYLOADS_SQL),
    ("narratives_json_roundtrip", sql.COMPUTE_NARRATIVES_SQL),
    ("clean_content_embeddings", sql.CLEAN_CONTENT_EMBEDDINGS_SQL),
    ("validate_content_embeddings", sql.VALIDATE_CONTENT_EMBEDDINGS_SQL),
    ("content_embeddings_by_index", sql.CONTENT_EMBEDDINGS_BY_INDEX_SQL),
    ("content_embedding_matrix", sql.CONTENT_EMBEDDING_MATRIX_SQL),
    ("content_embedding_coverage", sql.CONTENT_EMBEDDING_COVERAGE_SQL),
    ("narrative_index_sequences", sql.NARRATIVE_INDEX_SEQUENCES_SQL),
    ("session_multi_hot", sql.SESSION_MULTI_HOT_SQL),
    ("mixed_narrative_index_sequences", sql.MIXED_NARRATIVE_INDEX_SEQUENCES_SQL),
    ("session_content_vectors", sql.SESSION_CONTENT_VECTORS_SQL),
    ("content_similar_tours", sql.CONTENT_SIMILAR_TOURS_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, name, query):
    d = sf_dir("sf0.1")
    assert_same_rows(getattr(jobs, name)(spark, d), query, d, digits=5)


@pytest.mark.parametrize("name,query", CASES[:4], ids=[c[0] for c in CASES[:4]])
def test_job_matches_sql_on_odd_rows(spark, name, query):
    d = sf_dir("odd")
    assert_same_rows(getattr(jobs, name)(spark, d), query, d, digits=5)
