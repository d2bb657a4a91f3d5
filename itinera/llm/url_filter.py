"""Allow or block URLs by rules, and by a learned model where no rule applies.

A rule is a host and the beginning of a path. It fits that host and all of its
subdomains; of several fitting rules the longest decides. All other URLs are judged
by a logistic regression on hashed n-grams of characters: those of the host, with marks
at both ends, and those of the path, each kind apart from the other. It is trained on
a small table of labelled URLs. :func:`example_urls` makes one that stands for gambling,
adult, pill-selling, advertising and malware hosts against ordinary ones; a table of
URLs labelled by hand can take its place.

Everything is a Spark SQL expression or a Spark ML stage, and judging shuffles nothing.
Rules are compiled into the expression; they may be hundreds, not millions.

Defined results: a URL that is null or has no ``://`` has an empty host and path and is
judged by these; with labels of fewer than two verdicts there is no model, and what no
rule decides is allowed; repeated rows each get their row.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.llm.secret_scan import let
from itinera.session import cut_lineage

ALLOW, BLOCK = "allow", "block"
N_GRAMS = (3, 4)
FEATURES = 1 << 16
# Words in the host names of pages that a text corpus can do without, and of others.
UNWANTED = """casino poker slots jackpot bet bets betting gambling lottery pills viagra pharma steroids adult porn sex xxx
nude escort webcam spam scam phishing malware warez keygen torrent ads adserver banner track tracker popup affiliate payday""".split()
ORDINARY = """news weather travel hotel museum library school university science history music garden kitchen recipe health
doctor sport football city region map photo video book journal review forum wiki blog shop market bank insurance car train
flight family kids house design art film theatre radio law office jobs software data cloud mobile support help docs
community church nature animals tickets tours games press magazine energy water street people women youth language""".split()
BESIDE = ["", "my-", "best-", "the", "-online", "-24", "hub", "-world"]
BEFORE, DOMAINS = ["", "www.", "m.", "blog."], ["com", "net", "org", "de", "info"]
PATHS = ["/", "/en/", "/de/12", "/fr/345.html", "/es/6789/", "/index.html", "/2024/01/today"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    host: str
    path: str
    verdict: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, A to Z in lower case, and the path after it."""
    part = lambda number: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", number), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """``rule`` (host and path as one string) and ``verdict`` of the longest fitting rule; null if none fits."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = F.endswith(F.concat(F.lit("."), host), F.lit("." + rule.host)) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def _n_grams(text: Column, kind: str) -> Column:
    """All runs of neighbouring characters of the wanted lengths, marked with ``kind``."""
    def of_length(characters: Column, n: int) -> Column:
        gram = lambda at: F.concat(F.lit(kind), *[F.element_at(characters, at + k) for k in range(n)])
        places = F.sequence(F.lit(1), F.size(characters) - n + 1)
        return F.when(F.size(characters) >= n, F.transform(places, gram)).otherwise(F.array().cast("array<string>"))

    def grams(characters: Column) -> Column:
        return F.concat(*[of_length(characters, n) for n in N_GRAMS])

    return let(F.filter(F.split(text, ""), lambda c: c != ""), grams)


def with_n_grams(urls: DataFrame) -> DataFrame:
    """Add ``n_grams`` to a table with ``host`` and ``path``."""
    marked = F.concat(F.lit("^"), "host", F.lit("$"))
    return urls.withColumn("n_grams", F.concat(_n_grams(marked, "h"), _n_grams(F.col("path"), "p")))


def example_urls(spark: SparkSession) -> DataFrame:
    """Made-up URLs (``host``, ``path`` and ``verdict``) that combine the words above, some 900 of them."""
    rows = []
    for verdict, words in ((BLOCK, UNWANTED), (ALLOW, ORDINARY)):
        for i, word in enumerate(words):
            for j, more in enumerate(BESIDE):
                name = word + more if more.startswith("-") or more == "hub" else more + word
                at = i * 3 + j
                host = f"{BEFORE[at % len(BEFORE)]}{name}.{DOMAINS[at % len(DOMAINS)]}"
                rows.append((host, PATHS[at % len(PATHS)], verdict))
    return spark.createDataFrame(rows, "host string, path string, verdict string")


def train(labelled: DataFrame) -> PipelineModel | None:
    """A model from ``host``, ``path`` and ``verdict``; None unless both verdicts occur."""
    rows = with_n_grams(labelled.select("host", "path", (F.col("verdict") == BLOCK).cast("double").alias("blocked")))
    # A small table: few tasks for each of the many steps of the fit.
    rows = cut_lineage(rows.coalesce(4))
    if rows.select("blocked").distinct().count() < 2:
        return None
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="n_grams", outputCol="features")
    fit = LogisticRegression(labelCol="blocked", regParam=1e-3, standardization=False, maxIter=50)
    return Pipeline(stages=[hashed, fit]).fit(rows)


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], model: PipelineModel | None, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Per page its ``host``, ``path``, the ``rule`` that decides (null if none), ``verdict``, and ``block_score``,
    the probability that the model gives for blocking."""
    host, path = host_and_path(F.col(url_col))
    rows = with_n_grams(pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")))
    if model is None:
        rows = rows.withColumn("block_score", F.lit(0.0))
    else:
        rows = model.transform(rows).withColumn("block_score", vector_to_array("probability")[1])
    rows = rows.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    learned = F.when(F.col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    return rows.select(F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"),
                       F.coalesce("found.verdict", learned).alias("verdict"), "block_score")
