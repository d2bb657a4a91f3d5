"""The dataset jobs on a hand-sized table set whose answers are known."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fixtures import write_tables
from itinera.config import ContentParams, DatasetParams, JobParams
from itinera.plans import jobs

PARAMS = JobParams(
    dataset=DatasetParams(start_date="2024-01-01", end_date="2024-01-03", min_visitors_per_tour=2,
                          min_narrative_size=2, test_ratio=0.3),
    content=ContentParams(dimension=2),
)


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def by_session(df):
    return {r["session_id"]: r for r in df.collect()}


def test_clicks_keep_valid_rows_in_range(spark, golden):
    clicks = jobs.load_tour_clicks(spark, golden, PARAMS)
    assert clicks.count() == 10
    assert clicks.filter(F.col("tour_id") <= 0).count() == 0


def test_popular_clicks_drop_unpopular_tour(spark, golden):
    counts = {r["tour_id"]: r for r in jobs.tour_visitor_counts(spark, golden, PARAMS).collect()}
    assert counts[7]["n_visitors"] == 1  # the NULL visitor does not count
    assert counts[10]["n_visitors"] == 2 and counts[10]["n_views"] == 3
    assert jobs.popular_tour_clicks(spark, golden, PARAMS).count() == 8


def test_vocabulary_in_numeric_order(spark, golden):
    vocab = {r["tour_token"]: r["tour_index"] for r in jobs.build_vocabulary(spark, golden, PARAMS).collect()}
    assert vocab == {"t2": 1, "t10": 2, "t30": 3}


def test_narratives_order_ties_and_repeats(spark, golden):
    got = by_session(jobs.compute_narratives(spark, golden, PARAMS))
    assert set(got) == {"s1", "s2", "s3"}
    assert got["s1"]["narrative"] == ["t2", "t10", "t10"]
    assert got["s2"]["narrative"] == ["t2", "t30"]
    assert got["s3"]["narrative"] == ["t10", "t30"]
    assert [e["tour_id"] for e in got["s1"]["events"]] == [2, 10, 10]


def test_index_sequences_and_multi_hot(spark, golden):
    seq = by_session(jobs.narrative_index_sequences(spark, golden, PARAMS))
    assert seq["s1"]["indices"] == [1, 2, 2]
    hot = by_session(jobs.session_multi_hot(spark, golden, PARAMS))
    assert hot["s1"]["item_indices"] == [1, 2] and hot["s2"]["item_indices"] == [1, 3]
    assert hot["s3"]["width"] == 4


def test_content_matrix_zero_fills(spark, golden):
    rows = {r["item_index"]: r["embedding"] for r in jobs.content_embedding_matrix(spark, golden, PARAMS).collect()}
    assert rows == {0: [0.0, 0.0], 1: [1.0, 0.0], 2: [0.0, 1.0], 3: [0.0, 0.0]}


def test_mixed_narratives_add_location_tokens(spark, golden):
    got = by_session(jobs.compute_mixed_narratives(spark, golden, PARAMS))
    assert got["s1"]["narrative"] == ["t2", "city;l7", "t10", "t10"]


def test_location_history_without_date_filter(spark, golden):
    params = JobParams(dataset=PARAMS.dataset.with_(filter_location_dates=False), content=PARAMS.content)
    got = by_session(jobs.compute_mixed_narratives(spark, golden, params))
    assert got["s1"]["narrative"][0] == "poi;l9"


def test_mixed_index_sequences_drop_locations(spark, golden):
    got = by_session(jobs.mixed_narrative_index_sequences(spark, golden, PARAMS))
    assert got["s1"]["indices"] == [1, 2, 2] and got["s1"]["n_dropped"] == 1


def test_unknown_token_fails_encoding(spark, golden):
    from itinera.operators.encoding import encode_narratives

    narratives = spark.createDataFrame(
        [("web", "en-US", "v1", "s1", ["t2", "t404"])],
        "platform string, locale_code string, visitor_id string, session_id string, narrative array<string>",
    )
    vocab = spark.createDataFrame([("t2", 1)], "tour_token string, tour_index int")
    with pytest.raises(Exception, match="not in the vocabulary"):
        encode_narratives(narratives, vocab, "error").collect()
    dropped = encode_narratives(narratives, vocab, "drop").first()
    assert dropped["indices"] == [1] and dropped["n_dropped"] == 1


def test_decoding_indices_gives_narratives_back(spark, golden):
    from itinera.operators.encoding import decode_indices, encode_narratives

    build_vocab = jobs.build_vocabulary(spark, golden, PARAMS)
    narratives = jobs.compute_narratives(spark, golden, PARAMS)
    decoded = by_session(decode_indices(encode_narratives(narratives, build_vocab), build_vocab))
    for sid, row in by_session(narratives).items():
        assert decoded[sid]["narrative"] == row["narrative"]
