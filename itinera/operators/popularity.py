"""Tour popularity: distinct visitors and views per tour, exact or estimated.

The exact count is two aggregations rather than a set-valued window. The first
groups by (tour, visitor) and collapses repeated views map-side; its shuffle is
keyed by both columns, so a tour that holds a large share of all views is spread
over many tasks. The second groups the distinct pairs by tour, again with a
partial aggregate per task, so each task sends one row per tour. No task ever
holds a tour's visitor set.

The estimated count sends one HyperLogLog sketch per tour and task instead of
the distinct pairs. Tours whose estimate lands near the threshold are recounted
exactly, so the popular set is exact wherever the true count is clearly above or
below the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.operators.joins import join_dimension, materialise


def tour_visitor_counts(clicks: DataFrame, min_visitors: int) -> DataFrame:
    """One row per tour: distinct non-NULL visitors, views with repeats, popular flag."""
    pairs = clicks.groupBy("tour_id", "visitor_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("tour_id").agg(
        F.count("visitor_id").cast("bigint").alias("n_visitors"),
        F.sum("n").cast("bigint").alias("n_views"),
    ).withColumn("is_popular", F.col("n_visitors") >= F.lit(min_visitors))


def popular_tours(counts: DataFrame) -> DataFrame:
    return counts.filter(F.col("is_popular")).select("tour_id", "n_visitors")


def attach_popularity(clicks: DataFrame, min_visitors: int, counts: DataFrame | None = None) -> DataFrame:
    """Clicks of popular tours with ``n_visitors`` attached; a tour is all in or all out."""
    if counts is None:
        counts = tour_visitor_counts(clicks, min_visitors)
    dim, n = materialise(popular_tours(counts))
    return join_dimension(clicks, dim, "tour_id", "inner", n_rows=n)


def approx_tour_visitor_counts(clicks: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct visitors per tour (HyperLogLog++), exact views."""
    return clicks.groupBy("tour_id").agg(
        F.coalesce(F.approx_count_distinct("visitor_id", relative_sd), F.lit(0)).cast("bigint").alias("n_visitors_est"),
        F.count(F.lit(1)).cast("bigint").alias("n_views"),
    )


def approx_popular_tours(clicks: DataFrame, min_visitors: int, relative_sd: float = 0.01,
                         band: float = 0.1) -> DataFrame:
    """Popular tours from estimates, with exact recounts for estimates within ``band`` of the threshold.

    Only the few borderline tours are counted exactly; their clicks are picked by
    a semi-join against that small set.
    """
    est = approx_tour_visitor_counts(clicks, relative_sd)
    low, high = min_visitors * (1 - band), min_visitors * (1 + band)
    est, _ = materialise(est.select("tour_id", "n_visitors_est"))
    sure = est.filter(F.col("n_visitors_est") > high).select("tour_id")
    border, n_border = materialise(
        est.filter((F.col("n_visitors_est") >= low) & (F.col("n_visitors_est") <= high)).select("tour_id")
    )
    border_clicks = join_dimension(clicks, border, "tour_id", "left_semi", n_rows=n_border)
    recount = tour_visitor_counts(border_clicks, min_visitors).filter("is_popular").select("tour_id")
    return sure.unionByName(recount)


def approx_popular_clicks(clicks: DataFrame, min_visitors: int, relative_sd: float = 0.01) -> DataFrame:
    tours, n = materialise(approx_popular_tours(clicks, min_visitors, relative_sd))
    return join_dimension(clicks, tours, "tour_id", "left_semi", n_rows=n)


def daily_visitor_sketches(clicks: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One row per tour and date: views and a mergeable HyperLogLog sketch of its visitors.

    A new date partition only needs its own sketches; any date window's counts
    come from merging the stored sketches, without rescanning the views. NULL
    visitors are not counted.
    """
    return clicks.groupBy("tour_id", "date").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_views"),
        F.hll_sketch_agg("visitor_id", lg_config_k).alias("visitor_sketch"),
    )


def unite_daily_sketches(sketches: DataFrame) -> DataFrame:
    """One row per tour and date from sketches of several batches of views."""
    return sketches.groupBy("tour_id", "date").agg(
        F.sum("n_views").cast("bigint").alias("n_views"),
        F.hll_union_agg("visitor_sketch").alias("visitor_sketch"),
    )


def merged_visitor_counts(sketches: DataFrame, min_visitors: int | None = None) -> DataFrame:
    """Per tour: estimated distinct visitors over all given sketch rows, and exact views."""
    out = sketches.groupBy("tour_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("visitor_sketch")).cast("bigint").alias("n_visitors_est"),
        F.sum("n_views").cast("bigint").alias("n_views"),
    )
    if min_visitors is not None:
        out = out.withColumn("is_popular", F.col("n_visitors_est") >= F.lit(min_visitors))
    return out
