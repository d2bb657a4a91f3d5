"""Session narratives: each session's events and tokens in time order.

A session is identified by (platform, locale_code, visitor_id, session_id);
NULL in any of these is a value of its own, as in any ``GROUP BY``. The grouping
is one shuffle keyed by the session. Each click travels as one narrow struct
(timestamp, token and the four event fields), the collected list is sorted by
that struct, and the events and tokens are projected out of it with higher-order
functions, so no Python runs. Sessions below the minimum token count are dropped
after grouping.

The sort key is the timestamp (NULL first), then the token and the event fields,
so equal timestamps get a fixed order that does not depend on how the input was
partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.config import SESSION_KEY
from itinera.functions.tokens import event_token


def _event_struct(strict: bool, extra: tuple[str, ...] = ()) -> F.Column:
    return F.struct(
        F.col("timestamp").alias("ts"),
        event_token(strict=strict).alias("token"),
        F.col("tour_id").cast("bigint").alias("tour_id"),
        F.col("location_id").cast("bigint").alias("location_id"),
        F.col("location_type").cast("string").alias("location_type"),
        F.col("event_name").alias("event_name"),
        *[F.col(c) for c in extra],
    )


def collect_session_events(clicks: DataFrame, group_by: tuple[str, ...] = (), extra: tuple[str, ...] = (),
                           strict: bool = True) -> DataFrame:
    """Grouping columns and ``_evs``: every click of the session as a struct, in narrative order.

    ``extra`` carries more click columns inside each struct (such as the split
    side), so several narrative sets can be cut from one grouping.
    """
    keys = [*group_by, *SESSION_KEY]
    return clicks.select(*keys, _event_struct(strict, extra).alias("e")).groupBy(*keys).agg(
        F.array_sort(F.collect_list("e")).alias("_evs")
    )


def narratives_from_events(grouped: DataFrame, min_narrative_size: int, keep=None,
                           group_by: tuple[str, ...] = ()) -> DataFrame:
    """Narratives from collected events, optionally keeping only events that pass ``keep``."""
    keys = [*group_by, *SESSION_KEY]
    evs = F.filter("_evs", keep) if keep is not None else F.col("_evs")
    return (
        grouped.select(*keys, evs.alias("_evs"))
        .select(
            *keys,
            F.transform(
                "_evs",
                lambda x: F.struct(
                    x["tour_id"].alias("tour_id"),
                    x["location_id"].alias("location_id"),
                    x["location_type"].alias("location_type"),
                    x["event_name"].alias("event_name"),
                ),
            ).alias("events"),
            F.filter(F.transform("_evs", lambda x: x["token"]), lambda t: t.isNotNull()).alias("narrative"),
        )
        .filter(F.size("narrative") >= F.lit(min_narrative_size))
    )


def compute_narratives(clicks: DataFrame, min_narrative_size: int, group_by: tuple[str, ...] = (),
                       strict: bool = True) -> DataFrame:
    """One row per session with at least ``min_narrative_size`` tokens.

    ``group_by`` adds leading grouping columns, such as the split side. Events
    whose name carries no token stay in ``events`` but add nothing to
    ``narrative``.
    """
    grouped = collect_session_events(clicks, group_by, strict=strict)
    return narratives_from_events(grouped, min_narrative_size, group_by=group_by)


def narrative_clicks_with_locations(popular_clicks: DataFrame, destination_clicks: DataFrame) -> DataFrame:
    """Popular tour clicks plus destination clicks, which skip the popularity filter."""
    tours = popular_clicks.drop("n_visitors")
    return tours.unionByName(destination_clicks, allowMissingColumns=True)


def train_test_narratives(sided_clicks: DataFrame, min_narrative_size: int) -> DataFrame:
    """Narratives per side from the train and test clicks only."""
    kept = sided_clicks.filter(F.col("side").isin("train", "test"))
    return compute_narratives(kept, min_narrative_size, group_by=("side",))


def split_narrative_sets(sided_events: DataFrame, min_narrative_size: int) -> tuple[DataFrame, DataFrame]:
    """All-session narratives and the train and test narratives, from one grouping.

    ``sided_events`` comes from :func:`collect_session_events` over sided clicks
    with ``extra=("side",)``. A session belongs to one visitor, so its clicks are
    either train or discarded, or test or discarded; each side's narrative keeps
    only that side's events, and the all-session narrative keeps every event.
    """
    def on_side(side: str):
        return lambda e: e["side"] == F.lit(side)

    everything = narratives_from_events(sided_events, min_narrative_size)
    sides = [
        narratives_from_events(sided_events, min_narrative_size, keep=on_side(side)).withColumn("side", F.lit(side))
        for side in ("train", "test")
    ]
    return everything, sides[0].unionByName(sides[1])


def length_profile(clicks: DataFrame, min_narrative_size: int) -> DataFrame:
    """Per platform and locale: sessions, tokens, sessions long enough to keep, longest and mean length.

    Session lengths are counted first (a partial aggregate per session), then
    summarised per platform and locale, so no session's events are collected.
    """
    tokens = clicks.select(*SESSION_KEY, event_token().alias("_token"))
    lengths = tokens.groupBy(*SESSION_KEY).agg(F.count("_token").alias("_len"))
    return lengths.groupBy("platform", "locale_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_sessions"),
        F.sum("_len").cast("bigint").alias("n_tokens"),
        F.count_if(F.col("_len") >= F.lit(min_narrative_size)).cast("bigint").alias("n_long_sessions"),
        F.max("_len").cast("bigint").alias("max_length"),
        F.avg("_len").cast("double").alias("mean_length"),
    )
