"""Laws of the visitor-and-tour split, checked on generated clicks."""

from __future__ import annotations

from pyspark.sql import functions as F

from itinera.operators.split import split_clicks, split_report


def clicks(spark, n=20000):
    return spark.range(n).select(
        F.when(F.col("id") % 97 == 0, None).otherwise((F.col("id") % 1500).cast("string")).alias("visitor_id"),
        ((F.col("id") * 7) % 300).alias("tour_id"),
    )


def test_sides_are_disjoint_and_stable(spark):
    sided = split_clicks(clicks(spark), 0.1, 42).cache()
    for key in ("visitor_id", "tour_id"):
        mixed = (
            sided.filter(F.col("side") != "discarded").groupBy(key)
            .agg(F.count_distinct("side").alias("n")).filter("n > 1").count()
        )
        assert mixed == 0
    assert sided.filter(F.col("visitor_id").isNull() & (F.col("side") != "discarded")).count() == 0
    again = split_clicks(clicks(spark), 0.1, 42)
    assert sorted(sided.collect(), key=repr) == sorted(again.collect(), key=repr)
    other = split_clicks(clicks(spark), 0.1, 43)
    assert sorted(sided.collect(), key=repr) != sorted(other.collect(), key=repr)


def test_test_share_near_ratio(spark):
    sided = split_clicks(clicks(spark), 0.1, 42)
    visitors = sided.filter(F.col("visitor_id").isNotNull()).select("visitor_id").distinct()
    from itinera.operators.split import test_side

    share = visitors.select(F.avg(test_side(F.col("visitor_id"), "visitor", 42, 0.1).cast("double"))).first()[0]
    assert 0.07 < share < 0.13


def test_report_sums_to_all_clicks(spark):
    sided = split_clicks(clicks(spark), 0.1, 42)
    report = {r["side"]: r for r in split_report(sided).collect()}
    assert set(report) == {"train", "test", "discarded"}
    assert sum(r["n_clicks"] for r in report.values()) == 20000


def test_report_lists_empty_sides(spark):
    sided = split_clicks(clicks(spark, 10), 0.0, 42)
    report = {r["side"]: r for r in split_report(sided).collect()}
    assert report["test"]["n_clicks"] == 0 and report["test"]["n_tours"] == 0
