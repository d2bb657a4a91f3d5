"""The dataset job: clean clicks, popular tours, vocabulary, split and narratives.

:class:`DatasetBuild` declares every intermediate table lazily, so a caller that
needs only the narratives gets one plan from the scan to the grouping.
:func:`prepare_dataset` runs the whole job with two passes over the raw views
(one for popularity, one for the popular clicks) and a single shuffle of the
popular clicks by session: the grouped sessions, tagged with their split side,
are materialised once and the all, train and test narrative sets are cut from
them. The report counts are read back from what the job wrote.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itinera.config import DatasetParams, JobParams
from itinera.operators.content import clean_content
from itinera.operators.narratives import (
    collect_session_events,
    compute_narratives,
    split_narrative_sets,
)
from itinera.operators.popularity import attach_popularity, popular_tours, tour_visitor_counts
from itinera.operators.split import split_clicks
from itinera.operators.vocabulary import build_vocabulary
from itinera.schemas import CONTENT_SCHEMA, NARRATIVE_SCHEMA, VOCABULARY_SCHEMA
from itinera.session import cut_lineage, job_dir, source_signature, temporary_tables
from itinera.sources.content import read_content_embeddings
from itinera.sources.jsonl import read_jsonl, write_jsonl
from itinera.sources.layout import TableLayout
from itinera.sources.versions import current_version, new_version, save_version
from itinera.sources.views import load_tour_clicks


class DatasetBuild:
    """Lazily declared tables of one dataset run."""

    def __init__(self, spark: SparkSession, layout: TableLayout, params: DatasetParams | None = None):
        self.spark = spark
        self.layout = layout
        self.params = params or DatasetParams()

    @cached_property
    def clicks(self) -> DataFrame:
        return load_tour_clicks(self.spark, self.layout.tour_views, self.params)

    @cached_property
    def counts(self) -> DataFrame:
        """Per-tour popularity, checkpointed: it is tour-sized and read several times."""
        return cut_lineage(tour_visitor_counts(self.clicks, self.params.min_visitors_per_tour))

    @cached_property
    def popular_clicks(self) -> DataFrame:
        return attach_popularity(self.clicks, self.params.min_visitors_per_tour, self.counts)

    @cached_property
    def vocabulary(self) -> DataFrame:
        return build_vocabulary(popular_tours(self.counts))

    @cached_property
    def sided_clicks(self) -> DataFrame:
        return split_clicks(self.popular_clicks.drop("n_visitors"), self.params.test_ratio, self.params.split_seed)

    @cached_property
    def narratives(self) -> DataFrame:
        return compute_narratives(self.popular_clicks.drop("n_visitors"), self.params.min_narrative_size)

    @cached_property
    def sided_events(self) -> DataFrame:
        """Each session's popular clicks, with their split side, in narrative order."""
        return collect_session_events(self.sided_clicks, extra=("side",))

    @cached_property
    def train_test_narratives(self) -> DataFrame:
        """Train and test narratives with their ``side``, from the one sided grouping."""
        return split_narrative_sets(self.sided_events, self.params.min_narrative_size)[1]


def dataset_counts(clicks_counts: DataFrame, popular_clicks: DataFrame, all_narratives: DataFrame,
                   train_test: DataFrame) -> DataFrame:
    """One-row report assembled from single-row aggregates, without a join."""
    parts = [
        clicks_counts.agg(F.count(F.lit(1)).alias("v")).select(F.lit("n_tours").alias("k"), "v"),
        clicks_counts.agg(F.count_if("is_popular").alias("v")).select(F.lit("n_popular_tours").alias("k"), "v"),
        popular_clicks.agg(F.count_distinct(F.struct("visitor_id")).alias("v")).select(F.lit("n_visitors").alias("k"), "v"),
        all_narratives.agg(F.count(F.lit(1)).alias("v")).select(F.lit("n_all_narratives").alias("k"), "v"),
        train_test.agg(F.count_if(F.col("side") == "train").alias("v")).select(F.lit("n_train_narratives").alias("k"), "v"),
        train_test.agg(F.count_if(F.col("side") == "test").alias("v")).select(F.lit("n_test_narratives").alias("k"), "v"),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)

    def pick(name: str) -> F.Column:
        return F.coalesce(F.max(F.when(F.col("k") == name, F.col("v"))), F.lit(0)).cast("bigint").alias(name)

    return rows.agg(
        pick("n_tours"),
        pick("n_popular_tours"),
        pick("n_visitors"),
        pick("n_popular_tours").alias("vocabulary_size"),
        pick("n_all_narratives"),
        pick("n_train_narratives"),
        pick("n_test_narratives"),
    )


def write_sides(split: DataFrame, path: str) -> None:
    """Write train and test narratives as JSON Lines, a folder for each side, also where a side has no narrative."""
    split = cut_lineage(split)
    for side in ("train", "test"):
        write_jsonl(split.filter(F.col("side") == side).drop("side"), f"{path}/side={side}")


def read_sides(spark: SparkSession, path: str) -> DataFrame:
    """The narratives that :func:`write_sides` wrote, with their ``side``."""
    return read_jsonl(spark, path, T.StructType(NARRATIVE_SCHEMA.fields + [T.StructField("side", T.StringType())]))


@dataclass(frozen=True)
class PreparedDataset:
    """The outputs of one run of :func:`prepare_dataset`."""

    folder: str

    @classmethod
    def current(cls, spark: SparkSession, out_dir: str) -> PreparedDataset | None:
        """What the last complete run with this ``out_dir`` wrote."""
        folder = current_version(spark, out_dir)
        return cls(folder) if folder else None

    @property
    def vocabulary_path(self) -> str:
        return f"{self.folder}/vocabulary"

    @property
    def all_path(self) -> str:
        return f"{self.folder}/narratives/all"

    @property
    def split_path(self) -> str:
        return f"{self.folder}/narratives/split"

    @property
    def report_path(self) -> str:
        return f"{self.folder}/report"

    @property
    def train_path(self) -> str:
        return f"{self.split_path}/side=train"

    @property
    def test_path(self) -> str:
        return f"{self.split_path}/side=test"

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        return read_jsonl(spark, self.vocabulary_path, VOCABULARY_SCHEMA)

    def all_narratives(self, spark: SparkSession) -> DataFrame:
        return read_jsonl(spark, self.all_path, NARRATIVE_SCHEMA)

    def split_narratives(self, spark: SparkSession) -> DataFrame:
        """Train and test narratives with their ``side``."""
        return read_sides(spark, self.split_path)

    def side_narratives(self, spark: SparkSession, side: str) -> DataFrame:
        return self.split_narratives(spark).filter(F.col("side") == side).drop("side")


@temporary_tables()
def prepare_dataset(spark: SparkSession, layout: TableLayout, out_dir: str,
                    params: DatasetParams | None = None) -> PreparedDataset:
    """Run the whole dataset job and write its four outputs and a report below ``out_dir``.

    The popular clicks, tagged with their split side, are grouped by session once;
    that grouping is materialised in the shared checkpoint folder and the all,
    train and test narrative sets are cut from it. Each run writes a version of its
    own, so a stopped run leaves the last one current.
    """
    build = DatasetBuild(spark, layout, params)
    sided_events = cut_lineage(build.sided_events)
    everything, split = split_narrative_sets(sided_events, build.params.min_narrative_size)
    with new_version(spark, out_dir) as folder:
        out = PreparedDataset(folder)
        write_jsonl(build.vocabulary, out.vocabulary_path)
        write_sides(split, out.split_path)
        write_jsonl(everything, out.all_path)
        report = dataset_counts(build.counts, sided_events, out.all_narratives(spark), out.split_narratives(spark))
        write_jsonl(report.coalesce(1), out.report_path)
    return out


def clean_tour_content(spark: SparkSession, data_dir: str, params: JobParams, renew: bool = False) -> DataFrame:
    """One usable vector per described tour, from the clean table kept for these inputs.

    The table is written when there is none for the present vectors, or on ``renew``.
    """
    raw = TableLayout(data_dir).content_embeddings
    root = job_dir(spark, source_signature(spark, [raw]), params.content, "content", "clean")
    current = current_version(spark, root)
    if current and not renew:
        return spark.read.schema(CONTENT_SCHEMA).parquet(current)
    return save_version(clean_content(read_content_embeddings(spark, raw), params.content.dimension), root)
