"""Streaming versions of the click table, tour popularity and session narratives.

All of them read the tour view tables as one file stream and run with an
``availableNow`` trigger: every run consumes whatever arrived since the last
committed batch and stops, which suits scheduled incremental runs. Progress
lives in each query's checkpoint folder, below the shared output root. Files are
appended, never changed in place: a file that was read is not read again.

* Clicks go to a Parquet file sink, which commits each batch's files in its own
  log, so a restart neither loses nor repeats a row.
* Visitor counts remember each (tour, visitor) pair in the state store,
  partitioned by that pair, so a tour with a large share of the views is spread
  over many tasks. A batch logs only what it adds to each tour's counts.
* Daily visitor sketches need no state: a batch logs its own sketches, and
  sketches of one tour and date unite.
* Narratives keep each session's clicks in the state store. A batch hands on only
  the sessions it touched, and their narratives replace the earlier ones. When a
  tour becomes popular, the sessions that viewed it are touched once more, so
  that they gain its events. Appended views never make a tour unpopular again.

Counts, sketches and narratives are kept as :class:`~itinera.streaming.batch_log.BatchLog`
tables. A session is one state row, so a task holds the longest session's clicks,
among them all views that carry neither visitor nor session id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itinera.config import SESSION_KEY, DatasetParams
from itinera.operators.joins import join_dimension, materialise
from itinera.operators.narratives import compute_narratives
from itinera.operators.popularity import daily_visitor_sketches, popular_tours, unite_daily_sketches
from itinera.schemas import CLICK_SCHEMA, NARRATIVE_SCHEMA, SESSION_KEY_FIELDS
from itinera.session import cut_lineage, path_exists, temporary_tables
from itinera.sources.views import flatten_tour_views
from itinera.streaming.batch_log import BATCH, BatchLog
from itinera.streaming.sources import tour_view_stream

# Version of the streaming plans; a new version starts from fresh checkpoints, since
# a changed plan cannot resume from state written by an older one.
PLAN_VERSION = 2

COUNT_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in ("tour_id", "n_visitors", "n_views")])
SKETCH_SCHEMA = T.StructType([
    T.StructField("tour_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("n_views", T.LongType()),
    T.StructField("visitor_sketch", T.BinaryType()),
])
TOUR_SCHEMA = T.StructType([T.StructField("tour_id", T.LongType())])
VIEWER_SCHEMA = T.StructType(TOUR_SCHEMA.fields + SESSION_KEY_FIELDS)


def state_tag(*parts: object) -> str:
    """Short stable name for the state of one source, parameter set and plan version."""
    return hashlib.sha1("|".join(map(str, (PLAN_VERSION, *parts))).encode()).hexdigest()[:16]


def click_stream(spark: SparkSession, view_paths: Sequence[str], params: DatasetParams,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    views = tour_view_stream(spark, view_paths, max_files_per_trigger)
    return flatten_tour_views(views, params.start_date, params.end_date)


def _consume(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
             mode: str = "append") -> None:
    """Hand everything that is available to ``write``, batch by batch, then stop."""
    (stream.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def ingest_clicks(spark: SparkSession, view_paths: Sequence[str], params: DatasetParams, table: str,
                  checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume all new view files into the click table; return the whole table."""
    query = (
        click_stream(spark, view_paths, params, max_files_per_trigger)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(table)
    )
    query.awaitTermination()
    return spark.read.schema(CLICK_SCHEMA).parquet(table)


# ---------------------------------------------------------------- popularity


def _add_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("tour_id").agg(F.sum("n_visitors").alias("n_visitors"), F.sum("n_views").alias("n_views"))


def maintain_visitor_counts(spark: SparkSession, view_paths: Sequence[str], params: DatasetParams, changes: str,
                            checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Add new files to the visitor and view counts of each tour; return the current counts."""
    log = BatchLog(spark, changes, COUNT_SCHEMA, _add_counts)
    clicks = click_stream(spark, view_paths, params, max_files_per_trigger).select("tour_id", "visitor_id")
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    # A pair is new if this batch, told by its time, is the only one it occurred in. Unlike dropDuplicates, an
    # aggregation collapses the views of a pair before the shuffle.
    pairs = clicks.filter(F.col("visitor_id").isNotNull()).withColumn("at", F.current_timestamp())
    pairs = pairs.groupBy("tour_id", "visitor_id").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    added = pairs.filter(F.col("first") == F.col("last")).select("tour_id", one.alias("n_visitors"), none.alias("n_views")).unionByName(
        clicks.select("tour_id", none.alias("n_visitors"), one.alias("n_views"))
    )
    _consume(added, lambda batch, batch_id: log.write(_add_counts(batch), batch_id), checkpoint, mode="update")
    log.fold()
    return log.table().withColumn("is_popular", F.col("n_visitors") >= F.lit(params.min_visitors_per_tour))


def maintain_daily_sketches(spark: SparkSession, view_paths: Sequence[str], params: DatasetParams, sketches: str,
                            checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Add new files to the visitor sketches of each tour and date; return the current sketches."""
    log = BatchLog(spark, sketches, SKETCH_SCHEMA, unite_daily_sketches)
    clicks = click_stream(spark, view_paths, params, max_files_per_trigger)
    _consume(clicks, lambda batch, batch_id: log.write(daily_visitor_sketches(batch), batch_id), checkpoint)
    log.fold()
    return log.table()


# ---------------------------------------------------------------- narratives


def _latest_narratives(rows: DataFrame) -> DataFrame:
    latest = rows.groupBy(*SESSION_KEY).agg(F.max_by(F.struct("events", "narrative"), BATCH).alias("last"))
    return latest.select(*SESSION_KEY, "last.events", "last.narrative")


def _by_tour(rows: DataFrame) -> DataFrame:
    """Distinct viewers laid out by tour, so that a few tours are found without reading all files."""
    return rows.select(*VIEWER_SCHEMA.fieldNames()).distinct().repartitionByRange("tour_id").sortWithinPartitions("tour_id")


def _touch_viewers(viewers: BatchLog, applied: BatchLog, popular: DataFrame, touched: str) -> None:
    """Write the sessions that viewed a tour which became popular since the last run to ``touched``.

    The tours are marked as applied only afterwards: after a stop in between, the
    next run touches the same sessions again, which changes nothing.
    """
    risen, n_risen = materialise(popular.join(applied.table(), "tour_id", "left_anti"))
    sessions = viewers.spark.createDataFrame([], T.StructType(SESSION_KEY_FIELDS))
    if n_risen:
        low, high = risen.agg(F.min("tour_id"), F.max("tour_id")).first()
        seen = viewers.rows().filter(F.col("tour_id").between(low, high))
        sessions = join_dimension(seen, risen, "tour_id", "left_semi", n_rows=n_risen).select(*SESSION_KEY).distinct()
    if n_risen or not path_exists(viewers.spark, touched):
        sessions.write.mode("append").parquet(touched)
    if n_risen:
        applied.write(risen, applied.next_batch())


@temporary_tables()
def maintain_narratives(spark: SparkSession, view_paths: Sequence[str], params: DatasetParams, store: str,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Renew the narratives of the sessions that new files touch; return all current narratives.

    A run reads the new files, the state of their sessions, and the sessions of
    tours that became popular with them. Other sessions stay as they are.
    """
    narratives = BatchLog(spark, f"{store}/narratives", NARRATIVE_SCHEMA, _latest_narratives)
    viewers = BatchLog(spark, f"{store}/viewers", VIEWER_SCHEMA, _by_tour)
    applied = BatchLog(spark, f"{store}/popular", TOUR_SCHEMA, lambda rows: rows.select("tour_id").distinct())
    touched = f"{store}/touched"

    counts = maintain_visitor_counts(spark, view_paths, params, f"{store}/counts", f"{checkpoint}/counts",
                                     max_files_per_trigger)
    popular, n_popular = materialise(popular_tours(counts).select("tour_id"))
    _touch_viewers(viewers, applied, popular, touched)

    click = F.struct("timestamp", "event_name", "tour_id")
    clicks = click_stream(spark, view_paths, params, max_files_per_trigger).select(*SESSION_KEY, click.alias("click"))
    touches = spark.readStream.schema(T.StructType(SESSION_KEY_FIELDS)).parquet(touched)
    # A touch adds no click (collect_list skips NULL), but makes the session part of the batch.
    sessions = clicks.unionByName(touches, allowMissingColumns=True).groupBy(*SESSION_KEY).agg(
        F.collect_list("click").alias("clicks")
    )

    @temporary_tables()
    def renew(batch: DataFrame, batch_id: int) -> None:
        seen = cut_lineage(batch).select(*SESSION_KEY, F.explode("clicks").alias("click")).select(*SESSION_KEY, "click.*")
        kept = join_dimension(seen, popular, "tour_id", "left_semi", n_rows=n_popular)
        kept = kept.withColumns({"location_type": F.lit(None).cast("string"), "location_id": F.lit(None).cast("bigint")})
        narratives.write(compute_narratives(kept, params.min_narrative_size), batch_id)
        viewers.write(_by_tour(join_dimension(seen, popular, "tour_id", "left_anti", n_rows=n_popular)), batch_id)

    _consume(sessions, renew, f"{checkpoint}/sessions", mode="update")
    narratives.fold()
    viewers.fold()
    return narratives.table()
