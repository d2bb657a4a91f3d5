"""Learn a decision list of readable threshold rules for text quality, and apply it as one Spark expression.

Text statistics, binning, counting and the final verdict are Spark SQL
expressions; no Python runs on the data. The learner needs only how many
labelled documents of each class fall into each cell of a coarse grid over the
rates below, so all labelled documents count and a table of bounded size reaches
the driver.

Rules are found by sequential covering. A rule grows by the threshold condition
that tells bad documents best from the rest (information gain on the growing
part), is cut back to the first conditions that do best on the pruning part, and
is kept if it is precise enough there. Its documents are then set aside and the
next rule is sought. A document is dropped by the first rule that it meets.

Defined results: a null text has no words and fails; with no labels of one class
no rule is learned and only the fixed limits decide; repeated labels count as
often as they occur; repeated documents each get their row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.llm.secret_scan import let
from itinera.session import cut_lineage

BLANKS = " \t\n\x0b\f\r"
WINDOW = 8
# Rates that rules may test, as expressions over the statistics.
RATES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "letters_per_word": "word_chars / greatest(n_words, 1)",
    "capitals_share": "n_capitals / greatest(word_chars, 1)",
    "repeated_words_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines_share": "n_dup_lines / greatest(n_lines, 1)",
}


def _repeated_words(words: Column) -> Column:
    """Words inside eight-word windows that occur twice or more."""
    def covered(windows: Column) -> Column:
        numbered = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

        def places(s: Column) -> Column:
            same = lambda x, i: F.get(s, i)["w"].eqNullSafe(x["w"])
            return F.transform(F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"])

        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("stop"))
        return F.aggregate(
            F.sort_array(let(numbered, places)), start,
            lambda s, i: F.struct((s["n"] + i + WINDOW - F.greatest(i, s["stop"])).alias("n"), (i + WINDOW).alias("stop")),
            lambda s: s["n"])

    def count(hashes: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1)),
                              lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))
        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))

    return F.when(F.size(words) > WINDOW, let(F.transform(words, lambda w: F.xxhash64(w)), count)).otherwise(0)


def text_statistics(text: Column) -> Column:
    """One struct of counts over a whole text."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    by_words = let(words, lambda w: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words")))
    by_lines = let(lines, lambda x: F.struct(
        F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    return F.struct(by_words.alias("words"), by_lines.alias("lines"),
                    F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"),
                    F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"))


def measured(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The statistics of every document, worked out once and stored; texts are left behind."""
    rows = cut_lineage(documents.select(F.col(id_col).alias("id"), text_statistics(F.col(text_col)).alias("s")))
    names = ["s.words.n_words", "s.words.word_chars", "s.n_symbols", "s.lines.n_dup_lines", "s.words.n_repeat_words",
             "s.lines.n_lines", "s.n_capitals"]
    return rows.select("id", *[F.col(n).cast("long").alias(n.rpartition(".")[2]) for n in names])


@dataclass(frozen=True)
class Condition:
    rate: str
    above: bool
    threshold: float

    def expression(self) -> Column:
        value = F.expr(RATES[self.rate])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.rate} {'>' if self.above else '<='} {self.threshold:.4g}"


def _cells(statistics: DataFrame, labels: DataFrame, cuts: int) -> tuple[dict[str, list[float]], np.ndarray, np.ndarray]:
    """Thresholds of each rate; the occupied grid cells; their counts (growing/pruning part x good/bad)."""
    labelled = cut_lineage(labels.join(statistics, "id").select(
        "bad", (F.pmod(F.xxhash64("id"), F.lit(3)) == 0).cast("int").alias("part"),
        *[F.expr(e).alias(name) for name, e in RATES.items()]))
    shares = [(i + 0.5) / cuts for i in range(cuts)]
    found = labelled.groupBy("bad").agg(*[F.percentile_approx(name, shares, 1000).alias(name) for name in RATES]).collect()
    thresholds = {name: sorted({v for row in found for v in row[name]}) for name in RATES}
    bins = [sum((F.col(name) > t).cast("int") for t in thresholds[name]) if thresholds[name] else F.lit(0) for name in RATES]
    rows = labelled.groupBy(*[b.alias(name) for b, name in zip(bins, RATES)]).agg(
        *[F.count(F.when((F.col("part") == part) & (F.col("bad") == bad), 1)) for part in (0, 1) for bad in (0, 1)]).collect()
    table = np.asarray([tuple(r) for r in rows], np.int64).reshape(len(rows), len(RATES) + 4)
    return thresholds, table[:, :len(RATES)], table[:, len(RATES):].reshape(len(rows), 2, 2)


def learn_rules(statistics: DataFrame, labels: DataFrame, precision: float = 0.95, least_covered: int = 3,
                cuts: int = 6, most_conditions: int = 4) -> list[list[Condition]]:
    """Rules for bad documents, from labels (``id``, ``bad`` 0 or 1; null labels are left out).

    ``cuts`` thresholds per rate and class bound the grid, and so what reaches the driver.
    """
    labels = labels.filter(F.col("bad").isNotNull() & F.col("id").isNotNull())
    thresholds, cells, counts = _cells(statistics, labels, cuts)
    options = [(Condition(name, above, t), (cells[:, column] > at) == above)
               for column, name in enumerate(RATES) for at, t in enumerate(thresholds[name]) for above in (True, False)]
    left, rules = np.ones(len(cells), bool), []

    def covered(mask: np.ndarray, part: int) -> tuple[int, int]:
        good, bad = counts[mask & left, part].sum(axis=0)
        return int(good), int(bad)

    while len(cells):
        rule, mask = [], np.ones(len(cells), bool)
        while len(rule) < most_conditions:
            good, bad = covered(mask, 0)
            if not good or not bad:
                break
            now = math.log2(bad / (good + bad))

            def gain(inside: np.ndarray) -> float:
                g, b = covered(mask & inside, 0)
                return b * (math.log2(b / (g + b)) - now) if b else 0.0

            best = max(options, key=lambda option: gain(option[1]))
            if gain(best[1]) <= 1e-9:
                break
            rule.append(best)
            mask = mask & best[1]
        best_length, best_worth = 0, -1.0
        for length in range(1, len(rule) + 1):
            good, bad = covered(np.logical_and.reduce([m for _, m in rule[:length]]), 1)
            worth = (bad - good) / (bad + good) if bad + good else -1.0
            if worth > best_worth:
                best_length, best_worth = length, worth
        rule = rule[:best_length]
        if not rule:
            return rules
        mask = np.logical_and.reduce([m for _, m in rule])
        good, bad = np.add(covered(mask, 0), covered(mask, 1))
        if bad < least_covered or bad < precision * (good + bad):
            return rules
        rules.append([condition for condition, _ in rule])
        left &= ~mask
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """True for documents that no rule drops, as one ordered conditional expression."""
    kept = None
    for rule in rules:
        met = F.lit(True)
        for condition in rule:
            met = met & condition.expression()
        kept = F.when(met, False) if kept is None else kept.when(met, False)
    return F.lit(True) if kept is None else kept.otherwise(True)


def judge_documents(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    quality_col: str = "quality") -> DataFrame:
    """Statistics of every document, ``base_failed`` (too short or too repetitive) and ``kept``."""
    statistics = measured(documents, id_col, text_col)
    rules = learn_rules(statistics, labels.select(F.col(id_col).alias("id"), (F.col(quality_col) == 0).cast("int").alias("bad")))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return statistics.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & verdict(rules)).withColumnRenamed("id", id_col)
