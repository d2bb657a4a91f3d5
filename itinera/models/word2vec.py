"""Skip-gram Word2Vec over session narratives (Spark ML).

Each narrative is one sentence. The model's vocabulary is every token that
occurs at least ``min_count`` times across all narratives, repeats included.
The seed is always set (without it PySpark derives one from a per-process
string hash), and with one partition a refit on the same input gives the same
vectors. More partitions train in parallel and give up that exact repeatability.

A narrative's embedding is the sum of the vectors of its known tokens divided by
its full length, unknown tokens included, which is what the fitted model's
``transform`` computes.
"""

from __future__ import annotations


from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.config import SESSION_KEY, Word2VecParams
from itinera.operators.content import average_token_vectors


class EmptyVocabularyError(ValueError):
    """No token occurs often enough for Word2Vec to learn anything."""


def token_counts(narratives: DataFrame, min_count: int) -> DataFrame:
    """``word`` and ``n_occurrences`` for tokens occurring at least ``min_count`` times.

    The count is a partial aggregate per task before the shuffle, so a token
    that appears in a large share of all sessions costs one row per task.
    """
    words = narratives.select(F.explode("narrative").alias("word"))
    return (
        words.groupBy("word")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_occurrences"))
        .filter(F.col("n_occurrences") >= F.lit(min_count))
    )


def estimator(params: Word2VecParams) -> Word2Vec:
    return Word2Vec(
        vectorSize=params.vector_size,
        minCount=params.min_count,
        windowSize=params.window_size,
        maxIter=params.max_iter,
        stepSize=params.step_size,
        maxSentenceLength=params.max_sentence_length,
        numPartitions=params.num_partitions,
        seed=params.seed,
        inputCol="narrative",
        outputCol="embedding",
    )


def fit_word2vec(narratives: DataFrame, params: Word2VecParams) -> Word2VecModel:
    """Fit on the ``narrative`` column; fails clearly when no token qualifies."""
    if token_counts(narratives, params.min_count).limit(1).count() == 0:
        raise EmptyVocabularyError(
            f"no narrative token occurs {params.min_count} or more times; there is nothing for Word2Vec to learn"
        )
    return estimator(params).fit(narratives.select("narrative"))


def save_model(model: Word2VecModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> Word2VecModel:
    return Word2VecModel.load(path)


def word_vectors(model: Word2VecModel) -> DataFrame:
    """``word`` and its vector as ``array<float>``."""
    return model.getVectors().select("word", vector_to_array("vector", "float32").alias("vector"))


def session_embeddings(model: Word2VecModel, narratives: DataFrame) -> DataFrame:
    """Session key and ``embedding`` (doubles): known-token sum over the full length.

    The vectors are a table that meets the tokens in a join, broadcast only when it is small.
    """
    vectors = model.getVectors().select(F.col("word").alias("token"), vector_to_array("vector").alias("vector"))
    return average_token_vectors(narratives, vectors, model.getVectorSize()).withColumnRenamed("vector", "embedding")


def zero_embeddings(narratives: DataFrame, size: int) -> DataFrame:
    """The embedding of narratives when the model knows no token: all zeros."""
    return narratives.select(*SESSION_KEY, F.array_repeat(F.lit(0.0), size).alias("embedding"))
