"""Estimated popularity: bounded error, and exact decisions away from the threshold."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import sf_dir
from itinera.plans import jobs


def test_estimates_within_bound(spark):
    d = sf_dir("sf0.1")
    exact = {r["tour_id"]: r for r in jobs.tour_visitor_counts(spark, d).collect()}
    est = {r["tour_id"]: r for r in jobs.approx_tour_visitor_counts(spark, d).collect()}
    assert set(est) == set(exact)
    ok = [abs(est[t]["n_visitors_est"] - e["n_visitors"]) <= 0.05 * e["n_visitors"] + 1 for t, e in exact.items()]
    assert sum(ok) >= 0.99 * len(ok)
    assert all(est[t]["n_views"] == e["n_views"] for t, e in exact.items())


def test_popular_clicks_from_estimates(spark):
    d = sf_dir("sf0.1")
    counts = {r["tour_id"]: r["n_visitors"] for r in jobs.tour_visitor_counts(spark, d).collect()}
    kept = {r["tour_id"]: r["n"] for r in jobs.approx_popular_tour_clicks(spark, d).groupBy("tour_id")
            .agg(F.count(F.lit(1)).alias("n")).collect()}
    views = {r["tour_id"]: r["n_views"] for r in jobs.tour_visitor_counts(spark, d).collect()}
    for tour, n in counts.items():
        if n >= 525:
            assert kept.get(tour) == views[tour]
        if n <= 475:
            assert tour not in kept


def test_daily_sketches_merge_within_bound(spark):
    d = sf_dir("sf0.1")
    exact = {r["tour_id"]: r for r in jobs.tour_visitor_counts(spark, d).collect()}
    est = {r["tour_id"]: r for r in jobs.sketched_tour_visitor_counts(spark, d).collect()}
    assert set(est) == set(exact)
    ok = [abs(est[t]["n_visitors_est"] - e["n_visitors"]) <= 0.05 * e["n_visitors"] + 1 for t, e in exact.items()]
    assert sum(ok) >= 0.99 * len(ok)
    assert all(est[t]["n_views"] == e["n_views"] for t, e in exact.items())


def test_threshold_decisions_are_exact_near_the_threshold(spark):
    from itinera.operators.popularity import approx_popular_tours

    # Made-up clicks: tour t has exactly sizes[t] distinct visitors, each seen twice, plus NULL visitors.
    sizes = {1: 490, 2: 500, 3: 510, 4: 1000, 5: 10}
    rows = [(t, f"v{t}-{i}") for t, n in sizes.items() for i in range(n) for _ in range(2)]
    rows += [(t, None) for t in sizes]
    clicks = spark.createDataFrame(rows, "tour_id bigint, visitor_id string")
    kept = {r["tour_id"] for r in approx_popular_tours(clicks, 500).collect()}
    assert kept == {2, 3, 4}
