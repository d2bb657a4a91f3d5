"""Ready-to-run text jobs over a folder of tables, each on its whole table.

Every function takes ``(spark, data_dir)`` and returns a DataFrame. The folder
holds one Parquet file or folder per table. Vocabulary files are looked up in
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.llm import (
    bpe_codec,
    filter_audit,
    jaccard_join,
    language_id,
    language_model,
    mixing,
    prefix_forest,
    quality_rules,
    secret_scan,
    token_counts,
    token_shards,
    url_filter,
)
from itinera.llm.bpe_tables import tokenizer_path
from itinera.llm.url_filter import ALLOW, BLOCK, UrlRule

# Which hosts and paths the page job takes or leaves, whatever its model says.
URL_RULES = (
    UrlRule("org", "/", ALLOW),
    UrlRule("example.org", "/es/", BLOCK),
    UrlRule("example.org", "/en/1", BLOCK),
    UrlRule("com", "/fr/", ALLOW),
    UrlRule("com", "/de/", BLOCK),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and word-level BPE tokens of every document, and whether it exceeds 2,048 tokens."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors, by inner product, of every vector whose id is divisible by 20."""
    return prefix_forest.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether learned quality rules keep it."""
    judged = quality_rules.judge_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document: counts by known form, a digest of their places, and all places."""
    found = secret_scan.scan_secrets(table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(secret_scan.listed(F.col("known")), 256).alias("base_sha256"),
        secret_scan.listed(F.concat("known", "random")).alias("spans"))


def document_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text decoded from them, as digests."""
    return bpe_codec.encode_and_decode(table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def document_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids to shard files and list the documents as read back from them."""
    manifest = token_shards.write_shards(table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return token_shards.read_shards(manifest)


def document_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the weighted source mix takes of every document."""
    plan = mixing.plan_mix(table(spark, data_dir, "documents"))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                       (F.col("size") * F.size("shards")).alias("taken"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of near copies of every document, by its five-word shingles."""
    return jaccard_join.similarity_classes(table(spark, data_dir, "documents"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a language model trained without a seventh of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_texts(table(spark, data_dir, "documents"), ~held_out)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned without the third of them that is held out."""
    documents = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = language_id.predict(documents, language_id.train(documents, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by the rules above or else by the learned model."""
    model = url_filter.train(url_filter.example_urls(spark))
    return url_filter.judge_urls(table(spark, data_dir, "pages"), URL_RULES, model)


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes from every source, in all orders of the filters."""
    failures = filter_audit.text_failures(table(spark, data_dir, "documents"))
    return filter_audit.audit_filters(failures, table(spark, data_dir, "labels"))
