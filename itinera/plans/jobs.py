"""Ready-to-run jobs over a folder of input tables.

Every function here takes a session and the folder that holds the input tables
(``tour_page_views``, ``tour_page_views_legacy``, ``destination_page_views`` and
``tour_content_embeddings``, one Parquet file or folder each) and returns a
DataFrame. Jobs that write outputs put them below the session's shared output
folder (see :mod:`itinera.session`). Parameters default to the production
values in :mod:`itinera.config`.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.config import CLICK_COLUMNS, DatasetParams, JobParams
from itinera.functions.tokens import event_token, token_tour_id
from itinera.models.word2vec import (
    EmptyVocabularyError,
    fit_word2vec,
    load_model,
    save_model,
    session_embeddings,
    token_counts,
    word_vectors,
    zero_embeddings,
)
from itinera.operators.content import content_by_index, content_coverage, content_matrix
from itinera.operators.content import session_content_vectors as _vectors
from itinera.operators.content import validate_content
from itinera.operators.cooccurrence import viewed_together
from itinera.operators.encoding import encode_narratives, multi_hot
from itinera.operators.narratives import compute_narratives as _compute_narratives
from itinera.operators.narratives import length_profile, narrative_clicks_with_locations, split_narrative_sets
from itinera.operators.popularity import approx_popular_clicks, merged_visitor_counts
from itinera.operators.popularity import approx_tour_visitor_counts as _approx_counts
from itinera.operators.similarity import clustered_top_k, exact_top_k
from itinera.operators.split import split_report as _split_report
from itinera.operators.validation import destination_payload_failures, tour_payload_failures
from itinera.plans.dataset import DatasetBuild, clean_tour_content, dataset_counts, read_sides, write_sides
from itinera.plans.dataset import prepare_dataset as _prepare_dataset
from itinera.schemas import NARRATIVE_SCHEMA, VOCABULARY_SCHEMA
from itinera.session import cut_lineage, job_dir, output_dir, source_signature, temporary_tables
from itinera.sources.content import read_content_embeddings
from itinera.sources.jsonl import read_jsonl, write_jsonl
from itinera.sources.layout import TableLayout
from itinera.sources.versions import current_version, new_version, save_version
from itinera.sources.views import load_destination_clicks, read_tour_views
from itinera.sources.views import load_mixed_clicks as _load_mixed
from itinera.streaming.jobs import (
    ingest_clicks,
    maintain_daily_sketches,
    maintain_narratives,
    maintain_visitor_counts,
    state_tag,
)

DEFAULT = JobParams()


def _build(spark: SparkSession, data_dir: str, params: JobParams) -> DatasetBuild:
    return DatasetBuild(spark, TableLayout(data_dir), params.dataset)


# ---------------------------------------------------------------- clicks


def scan_merged_tour_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current and legacy tour views as one nested table with the union schema."""
    views = read_tour_views(spark, TableLayout(data_dir).tour_views)
    return views.select("event_id", "event_properties", "header", "user", "date", "event_name", "tour_id")


def load_tour_clicks(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Flat tour clicks in the date range with a positive tour id; location columns NULL."""
    return _build(spark, data_dir, params).clicks


def load_mixed_clicks(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Tour clicks and destination clicks as one flat table, duplicates kept."""
    layout = TableLayout(data_dir)
    return _load_mixed(spark, layout.tour_views, layout.destination_views, params.dataset)


def tour_visitor_counts(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Distinct visitors and views per tour, and whether the tour is popular."""
    return _build(spark, data_dir, params).counts


def popular_tour_clicks(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Clicks of popular tours with the tour's distinct visitor count."""
    return _build(spark, data_dir, params).popular_clicks.select(*CLICK_COLUMNS, "n_visitors")


def approx_tour_visitor_counts(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Estimated distinct visitors per tour, exact view counts."""
    return _approx_counts(_build(spark, data_dir, params).clicks)


def approx_popular_tour_clicks(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Clicks of popular tours chosen from estimated counts, exact near the threshold."""
    clicks = _build(spark, data_dir, params).clicks
    kept = approx_popular_clicks(clicks, params.dataset.min_visitors_per_tour)
    return kept.select("timestamp", "platform", "visitor_id", "session_id", "locale_code", "date", "event_name", "tour_id")


def sketched_tour_visitor_counts(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Estimated distinct visitors per tour merged from daily visitor sketches, with exact views.

    Sketches per tour and date are kept below the output folder. A later run reads
    only files that were added since, and the counts of any window come from its
    sketches without rescanning views.
    """
    base = _stream_dir(spark, "daily_sketches", data_dir, params)
    sketches = maintain_daily_sketches(spark, TableLayout(data_dir).tour_views, params.dataset, f"{base}/sketches",
                                       f"{base}/checkpoint")
    return merged_visitor_counts(sketches).select("tour_id", "n_visitors_est", "n_views")


@temporary_tables()
def build_vocabulary(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Popular tours numbered densely from 1 in ascending tour id, written as JSON Lines and read back."""
    with new_version(spark, job_dir(spark, data_dir, params, "vocabulary")) as path:
        write_jsonl(_build(spark, data_dir, params).vocabulary, path)
    return read_jsonl(spark, path, VOCABULARY_SCHEMA)


def split_clicks_train_test(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Popular clicks with their side: train, test or discarded."""
    return _build(spark, data_dir, params).sided_clicks.select(*CLICK_COLUMNS, "side")


def split_report(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Clicks, visitors and tours on each side of the split."""
    return _split_report(_build(spark, data_dir, params).sided_clicks)


# ---------------------------------------------------------------- narratives


def compute_narratives(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Time-ordered token sequence of every long enough session over popular tours."""
    return _build(spark, data_dir, params).narratives


def narrative_length_profile(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Session lengths over popular tours per platform and locale, to choose the minimum length."""
    build = _build(spark, data_dir, params)
    return length_profile(build.popular_clicks.drop("n_visitors"), params.dataset.min_narrative_size)


def compute_mixed_narratives(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Narratives over popular tour clicks and destination views together."""
    return _mixed_narratives(_build(spark, data_dir, params))


def _mixed_narratives(build: DatasetBuild) -> DataFrame:
    places = load_destination_clicks(build.spark, build.layout.destination_views, build.params)
    clicks = narrative_clicks_with_locations(build.popular_clicks, places)
    return _compute_narratives(clicks, build.params.min_narrative_size)


@temporary_tables()
def train_test_narratives(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Train and test narratives written as JSON Lines, returned with their side."""
    with new_version(spark, job_dir(spark, data_dir, params, "train_test_narratives")) as path:
        write_sides(_build(spark, data_dir, params).train_test_narratives, path)
    return read_sides(spark, path).select("side", "platform", "locale_code", "visitor_id", "session_id", "events", "narrative")


def event_tokens(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Every tour or destination click with its narrative token."""
    layout = TableLayout(data_dir)
    clicks = _load_mixed(spark, layout.tour_views, layout.destination_views, params.dataset, keep_columns=("event_id",))
    return clicks.select("event_id", "event_name", "tour_id", "location_type", "location_id",
                         event_token().alias("token"))


def dataset_report(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Counts of the dataset job: tours, popular tours, visitors, vocabulary and set sizes."""
    build = _build(spark, data_dir, params)
    events = cut_lineage(build.sided_events)
    everything, split = split_narrative_sets(events, params.dataset.min_narrative_size)
    return dataset_counts(build.counts, events, everything, split)


def prepare_dataset(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Run the dataset job, writing its outputs; returns the all-sessions narrative set."""
    out = _prepare_dataset(spark, TableLayout(data_dir), job_dir(spark, data_dir, params, "dataset"), params.dataset)
    return out.all_narratives(spark)


def with_dataset(params: JobParams = DEFAULT, **changes) -> JobParams:
    """``params`` with some dataset parameters changed, e.g. a lower threshold for small data."""
    return replace(params, dataset=DatasetParams(**{**params.dataset.__dict__, **changes}))


# ---------------------------------------------------------------- validation and round trips


def validate_event_payloads(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Raw view rows that cannot form a token, written to the quarantine folder."""
    layout = TableLayout(data_dir)
    failures = (
        tour_payload_failures(spark.read.parquet(layout.path("tour_page_views")), "tour_page_views")
        .unionByName(tour_payload_failures(spark.read.parquet(layout.path("tour_page_views_legacy")), "tour_page_views_legacy"))
        .unionByName(destination_payload_failures(spark.read.parquet(layout.path("destination_page_views")), "destination_page_views"))
    )
    return save_version(failures, job_dir(spark, data_dir, params, "quarantine", "event_payloads"))


@temporary_tables()
def narratives_json_roundtrip(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Narratives and vocabulary written as JSON Lines; the narratives read back with the declared schema."""
    build = _build(spark, data_dir, params)
    with new_version(spark, job_dir(spark, data_dir, params, "json_roundtrip")) as base:
        write_jsonl(build.vocabulary, f"{base}/vocabulary")
        write_jsonl(build.narratives, f"{base}/narratives")
    return read_jsonl(spark, f"{base}/narratives", NARRATIVE_SCHEMA)


# ---------------------------------------------------------------- content vectors and encodings


def clean_content_embeddings(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """One latest usable vector per tour, written as the catalog later jobs read."""
    return clean_tour_content(spark, data_dir, params, renew=True)


def validate_content_embeddings(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Unusable embedding rows and tours with conflicting latest vectors, written aside."""

    raw = read_content_embeddings(spark, TableLayout(data_dir).content_embeddings)
    bad = validate_content(raw, params.content.dimension)
    return save_version(bad, job_dir(spark, data_dir, params, "quarantine", "content_embeddings"))


def content_embeddings_by_index(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Vocabulary index and content vector of each vocabulary tour that has one."""
    return content_by_index(_build(spark, data_dir, params).vocabulary, clean_tour_content(spark, data_dir, params))


def content_embedding_matrix(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """One content vector per index 0..V, zeros where a tour has none."""
    return content_matrix(_build(spark, data_dir, params).vocabulary, clean_tour_content(spark, data_dir, params),
                          params.content.dimension)


def content_embedding_coverage(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """How many vocabulary tours have a content vector, and how many rows are unusable."""

    raw = read_content_embeddings(spark, TableLayout(data_dir).content_embeddings)
    return content_coverage(_build(spark, data_dir, params).vocabulary, clean_tour_content(spark, data_dir, params), raw,
                            params.content.dimension)


def session_content_vectors(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Average content vector of each narrative over its full length."""
    return _vectors(_build(spark, data_dir, params).narratives, clean_tour_content(spark, data_dir, params),
                    params.content.dimension)


def narrative_index_sequences(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Each narrative as vocabulary indices, in order, repeats kept; unknown tokens fail."""
    build = _build(spark, data_dir, params)
    return encode_narratives(build.narratives, build.vocabulary, "error").drop("n_dropped")


def session_multi_hot(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Each narrative as its sorted set of vocabulary indices, with the model width V+1."""
    build = _build(spark, data_dir, params)
    vocab_size = build.vocabulary.count()
    return multi_hot(encode_narratives(build.narratives, build.vocabulary, "error"), vocab_size)


def mixed_narrative_index_sequences(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Mixed narratives as tour indices; location tokens are dropped and counted."""
    build = _build(spark, data_dir, params)
    return encode_narratives(_mixed_narratives(build), build.vocabulary, "drop")


# ---------------------------------------------------------------- similarity


def _content_candidates(spark: SparkSession, data_dir: str, params: JobParams) -> DataFrame:
    vocab = _build(spark, data_dir, params).vocabulary
    by_index = content_by_index(vocab, clean_tour_content(spark, data_dir, params))
    return by_index.join(vocab, "tour_index")


def _neighbour_columns(top: DataFrame) -> DataFrame:
    return top.select(F.col("item").alias("tour_token"), F.col("neighbour").alias("neighbour_token"), "rank", "similarity")


def content_similar_tours(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """The 10 most content-similar vocabulary tours of every vocabulary tour with a vector."""
    sim = params.similarity
    top = exact_top_k(_content_candidates(spark, data_dir, params), "tour_token", "tour_index",
                      "description_embeddings", sim.k, sim.block_size)
    return _neighbour_columns(top)


def approx_content_similar_tours(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Approximate content neighbours by cluster probing, for catalogues too large for all pairs."""
    sim = params.similarity
    top = clustered_top_k(_content_candidates(spark, data_dir, params), "tour_token", "tour_index",
                            "description_embeddings", sim.k, sim.n_clusters, sim.n_probe, sim.block_size, sim.seed)
    return _neighbour_columns(top)


def tours_viewed_together(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """The 10 tours sharing most sessions with each tour, popular or not: a yardstick for learned neighbours."""
    return viewed_together(_build(spark, data_dir, params).clicks, params.similarity.k)


# ---------------------------------------------------------------- Word2Vec


def _model_dir(spark: SparkSession, data_dir: str, params: JobParams) -> str:
    """Where the Word2Vec model fitted on these inputs with these parameters is kept."""
    signature = source_signature(spark, TableLayout(data_dir).tour_views)
    return output_dir(spark, "word2vec", state_tag(signature, params.dataset, params.word2vec))


def _word2vec(spark: SparkSession, data_dir: str, params: JobParams, refit: bool = False):
    """The model for these inputs (loaded when already fitted, else fitted and saved) and the narratives.

    The model is None when no token occurs often enough.
    """
    # Word2Vec reads its input several times (vocabulary, sizes, training): freeze it once.
    narratives = cut_lineage(_build(spark, data_dir, params).narratives)
    root = _model_dir(spark, data_dir, params)
    saved = current_version(spark, root)
    if saved and not refit:
        return load_model(saved), narratives
    try:
        model = fit_word2vec(narratives, params.word2vec)
    except EmptyVocabularyError:
        return None, narratives
    with new_version(spark, root) as path:
        save_model(model, path)
    return model, narratives


def w2v_vocabulary(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Tokens a Word2Vec fit keeps, with their occurrence counts."""
    return token_counts(_build(spark, data_dir, params).narratives, params.word2vec.min_count)


def train_word2vec(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Fit Word2Vec on the narratives, save the model, and return its word table.

    The model is saved under a fingerprint of the inputs and parameters, where
    the other Word2Vec jobs load it. With no token frequent enough there is no
    model; the word table is empty.
    """
    model, _ = _word2vec(spark, data_dir, params, refit=True)
    if model is None:
        return spark.createDataFrame([], "word string, vector array<float>")
    return word_vectors(model)


def w2v_tour_vectors(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Each known tour's learned vector keyed by tour id."""
    model, _ = _word2vec(spark, data_dir, params)
    if model is None:
        return spark.createDataFrame([], "tour_id bigint, word string, vector array<double>")
    return _vector_table(model).select(token_tour_id("word").alias("tour_id"), "word", "vector")


def _vector_table(model) -> DataFrame:
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def w2v_session_embeddings(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Each narrative's average token vector over its full length."""
    model, narratives = _word2vec(spark, data_dir, params)
    if model is None:
        return zero_embeddings(narratives, params.word2vec.vector_size)
    return session_embeddings(model, narratives)


def w2v_similar_tours(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """The 10 nearest tokens of every model token by cosine similarity; ties by smaller token."""
    model, _ = _word2vec(spark, data_dir, params)
    if model is None:
        return spark.createDataFrame([], "word string, rank int, neighbour string, similarity double")
    sim = params.similarity
    top = exact_top_k(_vector_table(model), "word", "word", "vector", sim.k, sim.block_size)
    return top.select(F.col("item").alias("word"), "rank", "neighbour", "similarity")


# ---------------------------------------------------------------- streaming


def _stream_dir(spark: SparkSession, name: str, data_dir: str, params: JobParams) -> str:
    return output_dir(spark, "streams", name, state_tag(data_dir, params.dataset))


def streaming_tour_clicks(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Ingest both tour view tables as a stream into the clean click table."""
    base = _stream_dir(spark, "tour_clicks", data_dir, params)
    return ingest_clicks(spark, TableLayout(data_dir).tour_views, params.dataset, f"{base}/table", f"{base}/checkpoint")


def streaming_tour_visitor_counts(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Per-tour distinct visitor and view counts kept current from the view stream."""
    base = _stream_dir(spark, "tour_visitor_counts", data_dir, params)
    return maintain_visitor_counts(spark, TableLayout(data_dir).tour_views, params.dataset, f"{base}/changes",
                                   f"{base}/checkpoint")


def streaming_session_narratives(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT) -> DataFrame:
    """Session narratives kept current from the view stream."""
    base = _stream_dir(spark, "session_narratives", data_dir, params)
    return maintain_narratives(spark, TableLayout(data_dir).tour_views, params.dataset, f"{base}/store",
                               f"{base}/checkpoint")
