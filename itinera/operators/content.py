"""Tour content vectors: validation, one clean vector per tour, and alignment to the vocabulary.

A row is usable when its vector is present, has exactly ``dimension`` values and
none of them is NULL. A tour's content vector is its latest usable vector (the
greatest ``computed_at``); when different vectors share that latest time the
tour has none, while exact copies of a row are harmless. The latest rows are
found by two partial aggregations, so copies collapse before any shuffle.

The aligned matrix has one row per vocabulary index 0..V; row 0 and tours
without a vector hold zeros. It stays a table keyed by index: nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.config import SESSION_KEY
from itinera.functions.tokens import token_tour_id, tour_token
from itinera.operators.joins import DEFAULT_MAX_BROADCAST_BYTES, fits_broadcast, materialise


def usable_vector(dimension: int, col: str = "description_embeddings") -> Column:
    v = F.col(col)
    return v.isNotNull() & (F.size(v) == F.lit(dimension)) & F.forall(v, lambda x: x.isNotNull())


def unusable_reason(dimension: int, col: str = "description_embeddings") -> Column:
    v = F.col(col)
    return (
        F.when(v.isNull(), F.lit("null_vector"))
        .when(F.size(v) != F.lit(dimension), F.lit("wrong_dimension"))
        .when(F.exists(v, lambda x: x.isNull()), F.lit("null_value"))
    )


def zeros(dimension: int, dtype: str = "float") -> Column:
    return F.array_repeat(F.lit(0.0).cast(dtype), dimension)


def _latest_candidates(embeddings: DataFrame, dimension: int) -> DataFrame:
    """Per tour: the latest time of a usable row and the smallest and largest vector then.

    Two partial aggregations, first by (tour, time) and then by tour, so copies of
    a row collapse inside each task before any shuffle and no task ever sorts all
    rows of one tour.
    """
    usable = embeddings.filter(usable_vector(dimension))
    per_time = usable.groupBy("tour_id", "computed_at").agg(
        F.min("description_embeddings").alias("_lo"),
        F.max("description_embeddings").alias("_hi"),
        F.min("model_version").alias("model_version"),
    )
    best = per_time.groupBy("tour_id").agg(
        F.max_by(F.struct("computed_at", "_lo", "_hi", "model_version"), "computed_at").alias("_best")
    )
    return best.select("tour_id", "_best.computed_at", "_best._lo", "_best._hi", "_best.model_version")


def clean_content(embeddings: DataFrame, dimension: int) -> DataFrame:
    """One row per tour with a usable, unambiguous latest vector."""
    best = _latest_candidates(embeddings, dimension)
    return best.filter(F.col("_lo") == F.col("_hi")).select(
        "tour_id",
        F.col("_lo").alias("description_embeddings"),
        "model_version",
        "computed_at",
    )


def validate_content(embeddings: DataFrame, dimension: int) -> DataFrame:
    """Every unusable row with its reason, plus one row per tour whose latest vectors conflict."""
    bad_rows = embeddings.filter(~usable_vector(dimension)).select(
        "tour_id", "computed_at", unusable_reason(dimension).alias("reason")
    )
    conflicts = _latest_candidates(embeddings, dimension).filter(F.col("_lo") != F.col("_hi")).select(
        "tour_id", "computed_at", F.lit("conflicting_vectors").alias("reason")
    )
    return bad_rows.unionByName(conflicts)


def vocabulary_tours(vocabulary: DataFrame) -> DataFrame:
    return vocabulary.select(token_tour_id("tour_token").alias("tour_id"), "tour_index")


def content_by_index(vocabulary: DataFrame, content: DataFrame) -> DataFrame:
    """Vocabulary index and vector of every vocabulary tour that has one."""
    vocab = vocabulary_tours(vocabulary)
    return vocab.join(content.select("tour_id", "description_embeddings"), "tour_id", "inner").select(
        "tour_index", "description_embeddings"
    )


def content_matrix(vocabulary: DataFrame, content: DataFrame, dimension: int) -> DataFrame:
    """Rows 0..V; row 0 and tours without a vector are zeros."""
    spark = vocabulary.sparkSession
    vocab = vocabulary_tours(vocabulary)
    rows = vocab.join(content.select("tour_id", "description_embeddings"), "tour_id", "left").select(
        F.col("tour_index").cast("int").alias("item_index"),
        F.coalesce(F.col("description_embeddings"), zeros(dimension)).alias("embedding"),
    )
    row0 = spark.range(1).select(F.lit(0).cast("int").alias("item_index"), zeros(dimension).alias("embedding"))
    return row0.unionByName(rows)


def content_coverage(vocabulary: DataFrame, content: DataFrame, embeddings: DataFrame, dimension: int) -> DataFrame:
    """One row: vocabulary size, tours with and without a vector, unused vectors, unusable rows."""
    vocab = vocabulary_tours(vocabulary).select("tour_id", F.lit(True).alias("_in_vocab"))
    tagged = vocab.join(content.select("tour_id", F.lit(True).alias("_has_vec")), "tour_id", "full")
    per_tour = tagged.agg(
        F.count_if(F.col("_in_vocab").isNotNull()).alias("vocabulary_size"),
        F.count_if(F.col("_in_vocab").isNotNull() & F.col("_has_vec").isNotNull()).alias("with_vector"),
        F.count_if(F.col("_in_vocab").isNull() & F.col("_has_vec").isNotNull()).alias("unused_vectors"),
    )
    unusable = embeddings.agg(F.count_if(~usable_vector(dimension)).alias("unusable_rows"))
    parts = per_tour.select(F.posexplode(F.array(
        F.struct(F.lit("vocabulary_size").alias("k"), F.col("vocabulary_size").alias("v")),
        F.struct(F.lit("with_vector").alias("k"), F.col("with_vector").alias("v")),
        F.struct(F.lit("unused_vectors").alias("k"), F.col("unused_vectors").alias("v")),
    ))).select("col.*").unionByName(unusable.select(F.lit("unusable_rows").alias("k"), F.col("unusable_rows").alias("v")))

    def pick(name: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("k") == name, F.col("v"))), F.lit(0)).cast("bigint")

    return parts.agg(
        pick("vocabulary_size").alias("vocabulary_size"),
        pick("with_vector").alias("with_vector"),
        (pick("vocabulary_size") - pick("with_vector")).alias("without_vector"),
        pick("unused_vectors").alias("unused_vectors"),
        pick("unusable_rows").alias("unusable_rows"),
    )


def session_content_vectors(narratives: DataFrame, content: DataFrame, dimension: int,
                            max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Per narrative: sum of its tours' description vectors (repeats counted) over its full token count."""
    vectors = content.select(tour_token().alias("token"), F.col("description_embeddings").alias("vector"))
    return average_token_vectors(narratives, vectors, dimension, max_broadcast_bytes)


def average_token_vectors(narratives: DataFrame, vectors: DataFrame, dimension: int,
                          max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Per narrative: sum of its tokens' vectors over its full token count; tokens without a vector add zeros.

    ``vectors`` has a ``token``, each at most once, and its ``vector``. When the vector table is provably small it is broadcast: tokens are exploded
    and matched inside the narrative's own partition, and each session's vectors
    are summed there by a JVM vector aggregate, so no vector crosses a shuffle
    per token. Otherwise the tokens are first counted per (session, token), so the
    shuffle join with the vector table carries one row per distinct pair, and the
    scaled vectors are summed per session.
    """
    keys = list(SESSION_KEY)
    vectors, n = materialise(vectors.select(F.col("token").alias("_token"), F.col("vector").alias("_vec")))
    tokens = narratives.select(*keys, F.size("narrative").alias("_n"), F.explode_outer("narrative").alias("_token"))
    if fits_broadcast(vectors, n, max_broadcast_bytes):
        joined = tokens.join(F.broadcast(vectors), "_token", "left").select(
            *keys, "_n", F.coalesce(F.col("_vec"), zeros(dimension)).alias("_w")
        )
    else:
        pairs = tokens.groupBy(*keys, "_n", "_token").agg(F.count(F.lit(1)).alias("_k"))
        joined = pairs.join(vectors, "_token", "left").select(
            *keys, "_n",
            F.coalesce(F.transform("_vec", lambda x: x * F.col("_k")), zeros(dimension, "double")).alias("_w"),
        )
    summed = joined.groupBy(*keys, "_n").agg(Summarizer.sum(array_to_vector("_w")).alias("_sum"))
    return summed.select(
        *keys,
        F.transform(vector_to_array("_sum"), lambda x: F.when(F.col("_n") > 0, x / F.col("_n")).otherwise(F.lit(0.0)))
        .alias("vector"),
    )
