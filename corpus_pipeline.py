"""From raw documents to token ids for language-model training, in five stages.

``run(spark, data_dir)`` applies all stages to the folder's ``documents``. Each
stage gets what the one before it kept, as a Parquet table, so a stage can be
run again on its own and a lost executor costs no more than its share of one
stage. All stages but the last return the documents' own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.llm import bpe_codec, jaccard_join, language_id, mixing, secret_scan
from itinera.llm.bpe_tables import tokenizer_path
from itinera.session import cut_lineage


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter and texts in none of the languages that the labelled documents are in."""
    return language_id.in_known_languages(docs, language_id.train(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are 80 % alike or more."""
    return jaccard_join.one_of_each_class(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace keys, passwords and other random-looking strings in the texts; every document stays."""
    return secret_scan.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks, in shuffled output shards."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document taken, with digests of the ids and of the text decoded from them."""
    return bpe_codec.encode_and_decode(docs, tokenizer_path("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
