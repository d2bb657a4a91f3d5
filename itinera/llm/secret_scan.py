"""Find secrets in texts: known key forms by pattern, unknown ones by how random they look.

Everything is a Spark SQL expression; no Python runs on the data.

*Known forms* are assignments (``password = ...``), access keys and long
hexadecimal strings.

*Random strings* are runs of 20 or more characters that mix digits and letters.
The encoding is inferred from the characters used: hexadecimal in either case, one
letter case with digits (36 values), or both cases (64 values). With one letter
case, ``-`` and ``_`` only separate groups of characters, as in UUIDs: the string is
tested without them and found with them. Names such as ``top-10-places-in-rome`` are
no candidates: less than half of them is in groups that mix digits and letters. Four tests ask whether a
candidate could be drawn evenly from its alphabet:

- chi-squared: is each fifth of the alphabet used as often as it should be?
- letters: are the letters that words use most, and lower-case letters side by
  side, no more frequent than chance makes them? Names of functions and files
  such as ``getUserByIdV2AndAccount`` fail here.
- runs: does the string switch between the lower and the upper half of the
  alphabet as often as chance would?
- serial correlation: do neighbouring characters hang together?

The smallest of the four p-values, times four, bounds the candidate's p-value.
A generated key passes as random; numbered names, paths and other ordinary
strings fail. Failing is decided by the Benjamini-Hochberg rule over all
candidates of similar length, so that of all strings that are thrown out, at most
a ``false_rate`` share is random after all, however large the corpus is. Short
strings give weak tests, so each length class has its own bar. Where ordinary
strings are rare that rule would let them pass, so p-values under ``LEAST_P`` fail
in any case; that costs at most one random string in a hundred. The rule needs
only counts of candidates per length class and p-value step, a table of bounded
size.

Defined results: a null text is empty and has no spans; repeated rows each get
their row; spans are in characters, end exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which they are listed where they start at the same place.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
# A group of characters that has both a digit and a letter.
MIXED_GROUP = r"(?<![0-9A-Za-z])(?=[0-9]*[A-Za-z])(?=[A-Za-z]*[0-9])[0-9A-Za-z]+"
DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
# Alphabets in the order of their values; the web-safe signs of base 64 count as the ordinary ones.
HEX_ALPHABET, SINGLE_CASE, BASE_64 = DIGITS + LOWER[:6], DIGITS + LOWER, LOWER.upper() + LOWER + DIGITS + "+/"
SPAN = "array<struct<start:int,kind:int,stop:int,found:string>>"
KINDS = ("assign", "access", "hex", "random")
# A candidate's p-value is kept as a step: minus its natural logarithm, in twentieths.
STEP, LAST_STEP = 20, 800
LEAST_P = 0.01
# The letters that European languages use most, about five sixths of ordinary words.
USUAL_LETTERS = "etaoinsrlhdcu"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, also where ``body`` uses it inside a loop."""
    return F.element_at(F.transform(F.array(value), body), 1)


def matches(text: Column, pattern: str, kind: int, keep: Callable[[Column], Column] | None = None) -> Column:
    """Spans of the pattern's leftmost non-overlapping matches.

    The pieces between matches give the places: a match starts after all
    pieces and matches before it.
    """
    def place(found: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

        def step(state: Column, pair: Column) -> Column:
            begin = state["at"] + F.length(pair["piece"])
            stop = begin + F.length(pair["found"])
            span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), stop.alias("stop"), pair["found"].alias("found"))
            return F.struct(stop.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        pieces = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        pairs = F.arrays_zip(pieces.alias("piece"), found.alias("found"))
        return F.aggregate(pairs, start, step)["spans"]

    found = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.when(F.size(m) > 0, place(m)))
    spans = F.when(F.rlike(text, F.lit(pattern)), found)
    return F.coalesce(F.filter(spans, keep) if keep else spans, F.array().cast(SPAN))


def known_spans(text: Column) -> Column:
    """Spans of the known forms; an assignment counts if its value has 8 characters or more."""
    long_value = lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= 8
    return F.concat(matches(text, ASSIGN, 0, long_value), matches(text, ACCESS, 1), matches(text, HEX, 2))


def _random_step(found: Column) -> Column:
    """The p-value step of a candidate string; null if it does not mix digits and letters."""
    def wordlike(values: Column, pairs: Column, alphabet: str) -> Column:
        """Minus log p of having so many usual letters and neighbouring lower-case letters, for larger numbers only."""
        n, usual, lower = F.size(values), len(USUAL_LETTERS) / len(alphabet), len(LOWER) / len(alphabet)
        first = alphabet.index("a")
        is_lower = lambda v: v.between(first, first + 25)
        count = F.size(F.filter(values, lambda v: v.isin([alphabet.index(c) for c in USUAL_LETTERS]))) + F.size(
            F.filter(pairs, lambda p: is_lower(p["a"]) & is_lower(p["b"])))
        both = lower * lower
        variance = n * usual * (1 - usual) + (n - 1) * (
            both * (1 + 2 * lower - 3 * both) + 4 * usual * lower * (1 - lower))
        score = F.greatest(F.lit(0.0), (count - n * usual - (n - 1) * both) / F.sqrt(variance))
        return score * score / 2 + F.log(F.greatest(F.lit(1.0), score * math.sqrt(2 * math.pi)))

    def test(values: Column, alphabet: str) -> Column:
        n, size = F.size(values), len(alphabet)
        fifths = [sum(1 for v in range(size) if v * 5 // size == part) / size for part in range(5)]
        in_part = lambda part: F.size(F.filter(values, lambda v: F.floor(v * 5 / size) == part))
        chi = sum(F.pow(in_part(part) - n * share, F.lit(2)) / (n * share) for part, share in enumerate(fifths))
        pairs = F.arrays_zip(F.slice(values, F.lit(1), n - 1).alias("a"), F.slice(values, F.lit(2), n - 1).alias("b"))
        switches = F.size(F.filter(pairs, lambda p: (p["a"] * 2 < size) != (p["b"] * 2 < size)))
        runs = (switches - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        middle, spread = (size - 1) / 2, (size * size - 1) / 12
        together = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] - middle) * (p["b"] - middle))
        serial = together / spread / F.sqrt(n - 1)
        # Minus log p: exact for chi-squared with four degrees of freedom, a bound for the two normal scores.
        smallest = [chi / 2 - F.log1p(chi / 2), runs * runs / 2, serial * serial / 2]
        if size > len(HEX_ALPHABET):
            smallest.append(wordlike(values, pairs, alphabet))
        return F.greatest(F.lit(0.0), F.greatest(*smallest) - math.log(4))

    def scored(text: Column, alphabet: str) -> Column:
        characters = F.filter(F.split(text, ""), lambda c: c != "")
        places = F.transform(characters, lambda c: F.instr(F.lit(alphabet), c) - 1)
        return let(places, lambda values: test(values, alphabet))

    plain, joined = F.translate(found, "-_", "+/"), F.lower(F.translate(found, "-_", ""))
    lower, upper = F.rlike(found, F.lit("[a-z]")), F.rlike(found, F.lit("[A-Z]"))
    mixed = F.length(found) - F.length(F.regexp_replace(found, MIXED_GROUP, ""))
    value = (
        F.when(~F.rlike(found, F.lit("[0-9]")) | ~(lower | upper), F.lit(None))
        .when(lower & upper & F.rlike(joined, F.lit("[^0-9a-f]")), scored(plain, BASE_64))
        .when(mixed * 2 < F.length(found), F.lit(None))
        .when(~F.rlike(joined, F.lit("[^0-9a-f]")), scored(joined, HEX_ALPHABET))
        .when(~F.rlike(joined, F.lit("[^0-9a-z]")), scored(joined, SINGLE_CASE)))
    return F.least(F.floor(value * STEP), F.lit(LAST_STEP)).cast("int")


def _candidates(text: Column) -> Column:
    """Candidate strings with ``step`` and ``length_class`` (doublings of length)."""
    tested = F.transform(matches(text, CANDIDATE, 3), lambda s: F.struct(
        s.alias("span"), _random_step(s["found"]).alias("step"),
        F.floor(F.log2(s["stop"] - s["start"])).cast("int").alias("length_class")))
    return F.filter(tested, lambda c: c["step"].isNotNull())


def randomness_bars(documents: DataFrame, text_col: str = "text", false_rate: float = 0.05) -> dict[int, int]:
    """For each length class, the p-value step from which candidates are thrown out.

    Counts all candidates of all texts. At most one row per length class and
    step reaches the driver, some ten thousand in all.
    """
    counts = (
        documents.select(F.explode(_candidates(F.coalesce(F.col(text_col), F.lit("")))).alias("c"))
        .groupBy("c.length_class", "c.step").count().collect())
    bars, always = {}, math.ceil(-math.log(LEAST_P) * STEP)
    for length_class in {r.length_class for r in counts}:
        own = sorted(((r.step, r["count"]) for r in counts if r.length_class == length_class), reverse=True)
        total, beyond = sum(n for _, n in own), 0
        bars[length_class] = always
        for step, n in own:
            beyond += n
            if math.exp(-step / STEP) * total <= false_rate * beyond:
                bars[length_class] = min(step, always)
    return bars


def with_spans(documents: DataFrame, bars: dict[int, int], text_col: str = "text", known_col: str = "known_spans",
               random_col: str = "random_spans") -> DataFrame:
    """Add the spans of known forms, and those of random strings outside them."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    limits = F.create_map(*[F.lit(x) for pair in ({-1: 0} | bars).items() for x in pair])
    passed = F.filter(_candidates(text), lambda c: c["step"] < F.coalesce(
        F.element_at(limits, c["length_class"]), F.lit(LAST_STEP + 1)))
    both = let(known_spans(text), lambda known: F.struct(
        known.alias("known"),
        F.filter(F.transform(passed, lambda c: c["span"]), lambda s: ~F.exists(
            known, lambda k: (k["start"] < s["stop"]) & (s["start"] < k["stop"]))).alias("random")))
    return documents.withColumn("__spans", both).select(
        *documents.columns, F.col("__spans.known").alias(known_col), F.col("__spans.random").alias(random_col))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, by start and then kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["stop"])), ",")


def mask(text: Column, spans: Column, label: str = "[SECRET]") -> Column:
    """The text with every span, or group of overlapping spans, replaced by ``label``."""
    def step(state: Column, span: Column) -> Column:
        gap = F.when(span["start"] >= state["at"], F.concat(
            F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(label))).otherwise("")
        return F.struct(F.greatest(state["at"], span["stop"]).alias("at"), F.concat(state["out"], gap).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate(F.array_sort(spans), start, step,
                         lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def mask_secrets(documents: DataFrame, text_col: str = "text", false_rate: float = 0.05) -> DataFrame:
    """The documents with all secrets in their texts masked; a null text stays null."""
    bars = randomness_bars(documents, text_col, false_rate)
    found = with_spans(documents, bars, text_col, "__known", "__random")
    return found.withColumn(text_col, mask(F.col(text_col), F.concat("__known", "__random"))).select(*documents.columns)


def scan_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 false_rate: float = 0.05) -> DataFrame:
    """Per document the ``known`` and ``random`` spans found in its whole text."""
    documents = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    bars = randomness_bars(documents, "text", false_rate)
    return with_spans(documents, bars, "text", "known", "random").select(F.col("id").alias(id_col), "known", "random")
