"""Results do not depend on how the input rows are ordered or partitioned."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import canon, sf_dir
from itinera.config import DatasetParams
from itinera.operators.narratives import compute_narratives
from itinera.operators.popularity import attach_popularity, tour_visitor_counts
from itinera.operators.vocabulary import build_vocabulary
from itinera.sources.views import load_tour_clicks

PARAMS = DatasetParams(min_visitors_per_tour=60, min_narrative_size=5)


def base_clicks(spark):
    d = sf_dir("sf0.01")
    return load_tour_clicks(spark, [os.path.join(d, "tour_page_views.parquet"),
                                    os.path.join(d, "tour_page_views_legacy.parquet")], PARAMS).cache()


@settings(max_examples=4, deadline=None)
@given(parts=st.integers(min_value=1, max_value=17), seed=st.integers(min_value=0, max_value=10_000))
def test_shuffled_input_same_results(spark, parts, seed):
    from pyspark.sql import functions as F

    clicks = base_clicks(spark)
    shuffled = clicks.orderBy(F.rand(seed)).repartition(parts)

    def results(df):
        popular = attach_popularity(df, PARAMS.min_visitors_per_tour).drop("n_visitors")
        return (
            canon(tour_visitor_counts(df, PARAMS.min_visitors_per_tour).collect()),
            canon(build_vocabulary(popular).collect()),
            canon(compute_narratives(popular, PARAMS.min_narrative_size).collect()),
        )

    assert results(shuffled) == results(clicks)
