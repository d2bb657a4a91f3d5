"""Which model predicts best what a session views last?

The last tour of every narrative is held out. Word2Vec and the VAE are trained on what
is left of the sessions; description vectors and plain popularity are the yardsticks.
Each method ranks all tours that the session has not viewed.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.config import JobParams
from itinera.models.vae.blocks import fixed_layers
from itinera.models.vae.kernels import relu
from itinera.models.vae.layers import weights_to_table
from itinera.models.vae.scoring import with_modes
from itinera.models.vae.training import TrainParams, train
from itinera.models.word2vec import EmptyVocabularyError, fit_word2vec
from itinera.operators.content import content_by_index, vocabulary_tours
from itinera.operators.encoding import encode_narratives
from itinera.operators.joins import join_dimension
from itinera.operators.narratives import collect_session_events
from itinera.operators.ranking import rank_targets, summed_vectors, unit
from itinera.plans.dataset import clean_tour_content
from itinera.plans.vae_jobs import DEFAULT, VaeInputs, vae_inputs
from itinera.session import cut_lineage, job_dir, temporary_tables
from itinera.sources.versions import save_version

HIT_RANK = 10
METHODS = ("popularity", "content", "word2vec", "vae")
VECTORS = "tour_index int, vector array<double>"


def held_out_sessions(clicks: DataFrame, min_narrative_size: int) -> DataFrame:
    """``session`` (a number as a string), ``target_tour`` and ``narrative``, the session's tokens without the target's.

    The target is the tour with the latest known time, the smaller id on ties.
    Sessions without a known time or without any other tour are left out.
    """
    events = collect_session_events(clicks).filter(F.size("_evs") >= min_narrative_size)
    timed = F.transform(F.filter("_evs", lambda e: e["ts"].isNotNull()),
                        lambda e: F.struct(e["ts"].alias("ts"), (-e["tour_id"]).alias("before")))
    sessions = events.withColumn("target_tour", -F.array_max(timed)["before"]).select(
        F.monotonically_increasing_id().cast("string").alias("session"), "target_tour",
        F.transform(F.filter("_evs", lambda e: e["tour_id"] != F.col("target_tour")), lambda e: e["token"]).alias("narrative"))
    return cut_lineage(sessions.filter("target_tour is not null and size(narrative) > 0"))


def _word2vec_items(contexts: DataFrame, inputs: VaeInputs) -> DataFrame:
    try:
        model = fit_word2vec(contexts, inputs.params.word2vec)
    except EmptyVocabularyError:
        return contexts.sparkSession.createDataFrame([], VECTORS)
    words = model.getVectors().select(F.col("word").alias("tour_token"), vector_to_array("vector").alias("vector"))
    return inputs.vocabulary.join(words, "tour_token").select("tour_index", "vector")


def _vae_vectors(contexts: DataFrame, n_sessions: int, inputs: VaeInputs, train_params: TrainParams) -> tuple[DataFrame, DataFrame]:
    """Vectors of sessions and tours whose products are the VAE's output before the logistic function."""
    spark, keys, vae = contexts.sparkSession, ["session"], inputs.params.vae
    sessions = cut_lineage(inputs.sessions(contexts, keys))
    result = train(spark, sessions, inputs.matrix, inputs.weights, vae, train_params, keys=keys)
    weights = cut_lineage(weights_to_table(spark, result.weights))
    encoded = inputs.scored(with_modes(sessions, ["per_item"]), ["latent"], weights, keys)
    small = spark.sparkContext.broadcast(fixed_layers(weights, (6,), vae))

    def hidden(batches):
        for pdf in batches:
            if len(pdf):
                values = relu(np.stack(pdf["mu"].to_numpy()) @ small.value.W[6].T + small.value.b[6])
                # The last value meets the tour's bias.
                yield pd.DataFrame({"session": pdf["session"], "vector": list(np.hstack([values, np.ones((len(pdf), 1))]))})

    items = weights.filter("layer = 7 and row > 0").select(
        F.col("row").alias("tour_index"), F.concat("weights", F.array("bias")).alias("vector"))
    return encoded.select("session", "mu").mapInPandas(hidden, "session string, vector array<double>"), items


@temporary_tables()
def compare_tour_models(spark: SparkSession, data_dir: str, params: JobParams = DEFAULT,
                        train_params: TrainParams = TrainParams()) -> DataFrame:
    """Hit rate among the first ten and mean reciprocal rank of each method at the last tour of each session."""
    inputs = vae_inputs(spark, data_dir, params)
    contexts = held_out_sessions(inputs.build.popular_clicks.drop("n_visitors"), params.dataset.min_narrative_size)
    n_sessions, n_items = contexts.count(), inputs.n
    path = job_dir(spark, data_dir, (params, train_params), "model_comparison")
    ranks = []
    if n_sessions:
        tours = vocabulary_tours(inputs.vocabulary)
        encoded = encode_narratives(contexts, inputs.vocabulary, "error", ["session"], n_vocabulary=n_items - 1)
        targets = join_dimension(contexts.withColumnRenamed("target_tour", "tour_id"), tours, "tour_id", n_rows=n_items - 1)
        sessions = cut_lineage(targets.select("session", F.col("tour_index").cast("int").alias("target")).join(encoded, "session").withColumn(
            "seen", F.array_distinct("indices")))

        views = tours.join(inputs.build.counts, "tour_id").select(
            F.col("tour_index").cast("int"), F.array(F.col("n_visitors").cast("double")).alias("vector"))
        described = content_by_index(inputs.vocabulary, clean_tour_content(spark, data_dir, params)).select(
            F.col("tour_index").cast("int"), F.col("description_embeddings").cast("array<double>").alias("vector"))
        items = {"popularity": views, "content": described, "word2vec": _word2vec_items(contexts, inputs)}
        items, vectors = {name: cut_lineage(table) for name, table in items.items()}, {}
        for name in ("content", "word2vec"):
            # Cosines: the vectors are summed as they are, and compared at length 1.
            vectors[name] = summed_vectors(sessions, items[name], n_items)
            items[name] = items[name].withColumn("vector", unit(F.col("vector"))).filter("vector is not null")
        vectors["popularity"] = sessions.select("session", F.array(F.lit(1.0)).alias("vector"))
        vectors["vae"], items["vae"] = _vae_vectors(contexts, n_sessions, inputs, train_params)
        ranks = [rank_targets(sessions, vectors[name], items[name], n_items, n_sessions, params.vae, name == "vae").select(
            F.lit(name).alias("method"), "rank") for name in METHODS]
    # A row without a rank for each method, so that none is missing.
    none = spark.createDataFrame([(name, None) for name in METHODS], "method string, rank long")
    share = lambda total: F.coalesce(total, F.lit(0.0)) / max(1, n_sessions)
    found = reduce(DataFrame.unionByName, ranks, none).groupBy("method").agg(
        F.lit(n_sessions).cast("long").alias("n_sessions"),
        share(F.sum((F.col("rank") <= HIT_RANK).cast("double"))).alias("hit_rate"),
        share(F.sum(1 / F.col("rank"))).alias("mean_reciprocal_rank"))
    return save_version(found, path)
