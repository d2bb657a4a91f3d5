"""Score texts with a log-bilinear neural language model over words.

*Neural model.* The 20,000 most frequent words have vectors of their own: one for
each of the two places before the next word, and one as the next word. The vectors
of the two words before, added up, predict the vector of the next. All other words
share the vectors of their group, which their last two bytes give, and have a
probability within the group by their count.

*Training.* The contexts of all training texts are counted and dealt out in shares
of bounded size. A first model learns from one share; tasks then train it further,
each on a share of its own, and the results are averaged. Corpora of every size go
through both steps. Shares are made of neighbouring texts, whatever these say, so a text
repeated any number of times fills none. Training is noise-contrastive estimation in
NumPy and grows with the corpus.

*Normalising.* Words with like endings form classes of at most 128. A word's
probability is that of its class times that within the class, both after the same
two words, so that probabilities add up to one without a sum over all words.

*Word counts* cover every word of every training text and grow with the corpus.
The ``frequent`` words are broadcast, a table of fixed size that answers for most
tokens. The other tokens look up their counts in a shuffle join. Words travel as
64-bit hashes.

Tokens are runs of characters other than space and tab to carriage return,
with A-Z in lower case, and one end token per text.

Defined results: a null text has the end token only; without training texts all
scores follow from counts of zero; repeated rows each get their row and all count
in training.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.llm import text_arrays as ta
from itinera.session import cut_lineage

GROUPS = 31
CLASS_WORDS = 128
# Words seen less often in training learn no vector of their own.
LEAST_SEEN = 5
# Tokens of one share of the contexts.
SHARE_TOKENS = 4_000_000
END_WORD = np.int64(0)


@dataclass
class Words:
    """Tokens of a chunk of texts without the end tokens: hashes, suffix groups, and texts they belong to."""

    hashes: np.ndarray
    groups: np.ndarray
    owner: np.ndarray
    texts: int

    @classmethod
    def of(cls, column: pa.Array) -> Words:
        data, bounds = ta.flat_bytes(column)
        data = data + ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) * np.uint8(32)
        starts, ends, hashes = ta.blank_separated_words(data)
        last = data[ends - 1].astype(np.int64)
        before = np.where(ends - starts > 1, data[ends - 2], 0)
        return cls(hashes.view(np.int64), (7 * last + before) % GROUPS, np.searchsorted(bounds, starts, "right") - 1, len(column))


def _counted(words: Words) -> pa.RecordBatch:
    numbers, unique, first = ta.distinct(words.hashes)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.append(unique, END_WORD)), pa.array(np.append(words.groups[first], -1).astype(np.int32)),
         pa.array(np.append(np.bincount(numbers, minlength=len(unique)), words.texts).astype(np.int64))],
        ["word", "suffix", "n"])


def word_counts(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` (hash), ``suffix`` group and count ``n`` of every distinct token; the end token is word 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_counted(Words.of(part)) for part in ta.chunks(batch.column(0))]
            if parts:
                table = pa.Table.from_batches(parts).group_by(["word", "suffix"]).aggregate([("n", "sum")])
                yield from table.rename_columns(["word", "suffix", "n"]).to_batches()

    found = documents.select(F.col(text_col).alias("text")).mapInArrow(run, "word long, suffix int, n long")
    return found.groupBy("word").agg(F.min("suffix").alias("suffix"), F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, limit: int) -> pd.DataFrame:
    """The most frequent words, ``limit`` at most, in order.

    A count of words per sixteenth of a doubling, some hundred rows, tells how
    frequent a word must be, so that only the words themselves reach the driver.
    """
    step = F.floor(F.log2("n") * 16)
    steps = counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    room, least = limit, None
    for row in steps:
        room -= row["count"]
        if room < 0:
            break
        least = row["step"]
    chosen = counts.filter(step >= least) if least is not None else counts.limit(0)
    return chosen.toPandas().sort_values(["n", "word"], ascending=[False, True], ignore_index=True)


@dataclass
class WordTable:
    """The frequent words in order of hash, with their counts and, of the most frequent, the numbers of their vectors.

    The numbers after those, from ``own_words`` on, are for the groups and the end token.
    """

    words: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    own_words: int

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each hash in the table, -1 if it is not there."""
        if not len(self.words):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, -1)

    def units(self, places: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Numbers of the vectors that words have, alone or with their group."""
        own = np.append(self.own, -1)[places]
        return np.where(own >= 0, own, self.own_words + groups)


def with_contexts(units: np.ndarray, words: Words, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The two units before each token and its own (three rows), end tokens included, and the text of each token."""
    sizes = np.bincount(words.owner, minlength=words.texts)
    ends = np.cumsum(sizes)
    tokens = np.insert(units, ends, end)
    owner = np.repeat(np.arange(words.texts), sizes + 1)
    one = np.concatenate([[end], tokens[:-1]])
    two = np.concatenate([[end, end], tokens[:-2]])[:len(tokens)]
    two[ends - sizes + np.arange(words.texts)] = end
    return np.stack([two, one, tokens]), owner


def context_counts(documents: DataFrame, table, shares: int, text_col: str = "text") -> DataFrame:
    """How often each word follows each two words, by chunks of texts that are dealt to ``shares``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share, known = TaskContext.get().partitionId() * 7919, table.value
        size = known.own_words + GROUPS + 1
        for batch in batches:
            for part in ta.chunks(batch.column(0)):
                words = Words.of(part)
                numbers, unique, first = ta.distinct(words.hashes)
                units = known.units(known.find(unique), words.groups[first])[numbers]
                two, one, word = with_contexts(units, words, size - 1)[0].astype(np.int64)
                triples, counts = np.unique((two * size + one) * size + word, return_counts=True)
                share += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([share % shares], pa.int32()), pa.array([triples.tobytes()], pa.binary()),
                     pa.array([counts.astype(np.uint32).tobytes()], pa.binary())], ["share", "triples", "counts"])

    return documents.select(F.col(text_col).alias("text")).mapInArrow(run, "share int, triples binary, counts binary")


class LogBilinear:
    """Vectors of each unit as the second and first word before and as the next word, and a bias."""

    def __init__(self, frequency: np.ndarray, size: int, seed: int):
        draw = np.random.default_rng(seed)
        self.frequency = frequency / frequency.sum()
        self.far, self.near, self.target = draw.normal(0, 0.1, (3, len(frequency), size)).astype(np.float32)
        self.bias = np.log(self.frequency).astype(np.float32)

    def parts(self) -> list[np.ndarray]:
        return [self.far, self.near, self.target, self.bias[:, None]]

    def fit(self, triples: np.ndarray, counts: np.ndarray, steps: int, rate: float, batch: int = 2048, noise: int = 64,
            seed: int = 1) -> None:
        """Noise-contrastive estimation: tell real next words from ones drawn by frequency alone.

        Every counted token is seen once, and again until there were ``steps`` steps.
        """
        draw, size = np.random.default_rng(seed), len(self.bias)
        tokens = np.repeat(triples, counts)
        passes = max(1, -(-steps * batch // max(1, len(tokens))))
        total, step = passes * -(-len(tokens) // batch), 0
        parts = self.parts()
        squares = [np.full((size, 1), 1e-3, np.float32) for _ in parts]
        log_noise = np.log(noise * self.frequency).astype(np.float32)
        below = np.cumsum(self.frequency)

        def learn(part: int, units: np.ndarray, slopes: np.ndarray, speed: float) -> None:
            order = np.argsort(units, kind="stable")
            units = units[order]
            first = np.flatnonzero(np.append(True, units[1:] != units[:-1]))
            slopes, units = np.add.reduceat(slopes[order], first, axis=0), units[first]
            squares[part][units] += (slopes * slopes).mean(axis=1, keepdims=True)
            parts[part][units] -= speed * slopes / np.sqrt(squares[part][units])

        for _ in range(passes if len(tokens) else 0):
            draw.shuffle(tokens)
            for at in range(0, len(tokens), batch):
                picked = tokens[at:at + batch]
                before, word = np.divmod(picked, size)
                two, one = np.divmod(before, size)
                drawn = np.minimum(np.searchsorted(below, draw.random(noise)), size - 1)
                guess, own, other = self.far[two] + self.near[one], self.target[word], self.target[drawn]
                real = np.einsum("ij,ij->i", guess, own) + self.bias[word] - log_noise[word]
                false = guess @ other.T + (self.bias[drawn] - log_noise[drawn])
                up = -1 / (1 + np.exp(np.clip(real, -30, 30)))
                down = 1 / (1 + np.exp(-np.clip(false, -30, 30)))
                to_guess = up[:, None] * own + down @ other
                speed = rate * (1 - step / total)
                both = np.concatenate([word, drawn])
                learn(0, two, to_guess, speed)
                learn(1, one, to_guess, speed)
                learn(2, both, np.concatenate([up[:, None] * guess, down.T @ guess]), speed)
                learn(3, both, np.concatenate([up, down.sum(axis=0)])[:, None], speed)
                step += 1

    def pack(self) -> bytes:
        return np.concatenate(self.parts(), axis=1).tobytes()

    def unpack(self, values: np.ndarray) -> None:
        values = values.reshape(len(self.bias), -1).astype(np.float32)
        self.far, self.near, self.target = (x.copy() for x in np.split(values[:, :-1], 3, axis=1))
        self.bias = values[:, -1].copy()


def train(documents: DataFrame, table, model: LogBilinear, tokens: int, steps: int, text_col: str = "text") -> None:
    """Train the model on the contexts of all texts; ``tokens`` is how many there are."""
    shares = max(1, round(tokens / SHARE_TOKENS))

    def fitted(counts: DataFrame, steps: int, rate: float) -> None:
        shared = documents.sparkSession.sparkContext.broadcast(model)

        def fit(rows: pa.Table) -> pa.Table:
            own = copy.deepcopy(shared.value)
            joined = lambda name, kind: np.frombuffer(b"".join(rows[name].to_pylist()), kind)
            own.fit(joined("triples", np.int64), joined("counts", np.uint32), steps, rate)
            return pa.table({"share": rows["share"][:1], "n": pa.array([1], pa.int32()), "model": pa.array([own.pack()], pa.binary())})

        def add(rows: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(x.as_py(), np.float32) for x in rows["model"])
            return pa.table({"n": pa.array([len(rows)], pa.int32()), "model": pa.array([total.tobytes()], pa.binary())})

        # Sums of 32 models each reach the driver one after the other.
        models = counts.groupBy("share").applyInArrow(fit, "share int, n int, model binary")
        sums = models.groupBy(F.floor(F.col("share") / 32).alias("group")).applyInArrow(add, "n int, model binary")
        n, total = 0, 0.0
        for row in cut_lineage(sums).toLocalIterator():
            n, total = n + row["n"], total + np.frombuffer(row["model"], np.float32).astype(np.float64)
        if n:
            model.unpack(total / n)

    counts = cut_lineage(context_counts(documents, table, shares, text_col))
    first = counts.agg(F.min("share")).first()[0]
    if first is not None:
        fitted(counts.filter(F.col("share") == first), steps, 0.1)
        fitted(counts, 1, 0.05)


class Normalised:
    """Log10 probabilities of units after two others; ``starts`` are the first units of the classes."""

    def __init__(self, model: LogBilinear, starts: np.ndarray):
        self.model, self.starts = model, np.append(starts, len(model.bias))
        self.class_of = np.repeat(np.arange(len(starts)), np.diff(self.starts))
        # A class is as likely as its words together, and points where they point on average.
        weight = np.exp(model.bias.astype(np.float64))
        mass = np.add.reduceat(weight, starts)
        self.bias = np.log(mass).astype(np.float32)
        self.target = (np.add.reduceat(model.target * weight[:, None], starts) / mass[:, None]).astype(np.float32)

    @staticmethod
    def _log_share(values: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        own = values[np.arange(len(values)), chosen]
        most = values.max(axis=1)
        values -= most[:, None]
        np.exp(values, out=values)
        return own - most - np.log(values.sum(axis=1))

    def __call__(self, two: np.ndarray, one: np.ndarray, word: np.ndarray) -> np.ndarray:
        guess, classes = self.model.far[two] + self.model.near[one], self.class_of[word]
        out = np.empty(len(word))
        for at in range(0, len(word), 4096):
            part = slice(at, at + 4096)
            out[part] = self._log_share(guess[part] @ self.target.T + self.bias, classes[part])
        order = np.argsort(classes, kind="stable")
        ends = np.searchsorted(classes[order], np.arange(len(self.starts)))
        for number in np.flatnonzero((np.diff(self.starts) > 1) & (np.diff(ends) > 0)):
            first, last = self.starts[number:number + 2]
            for at in range(ends[number], ends[number + 1], 8192):
                own = order[at:min(at + 8192, ends[number + 1])]
                out[own] += self._log_share(guess[own] @ self.model.target[first:last].T + self.model.bias[first:last], word[own] - first)
        return out / np.log(10)


def score_texts(documents: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
                frequent: int = 200_000, own_vectors: int = 20_000, vector_size: int = 24, steps: int = 1500,
                seed: int = 1) -> DataFrame:
    """Log10 probabilities of every text, learned from the rows that ``learn_from`` admits.

    Returns ``id_col``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that
    occur in training texts), ``train_tokens``, ``base_score`` (single words
    with one added to each count) and ``score`` (the model).
    """
    context = documents.sparkSession.sparkContext
    training = documents.filter(learn_from)
    counts = cut_lineage(word_counts(training, text_col))
    by_group = counts.groupBy("suffix").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()
    total, distinct = sum(r.n for r in by_group), sum(r.words for r in by_group)
    group_counts, group_words = np.zeros((2, GROUPS + 1))
    for r in by_group:
        group_counts[r.suffix], group_words[r.suffix] = r.n, r.words

    top = most_frequent(counts.filter(F.col("word") != int(END_WORD)), frequent)
    # Words with vectors of their own are numbered by ending, so that a class is a run of numbers.
    chosen = top[:own_vectors][top["n"][:own_vectors] >= LEAST_SEEN]
    np.subtract.at(group_counts, chosen["suffix"], chosen["n"])
    np.subtract.at(group_words, chosen["suffix"], 1)
    by_ending = np.argsort(chosen["suffix"].to_numpy(), kind="stable")
    own = np.full(len(top), -1)
    own[by_ending] = np.arange(len(chosen))
    endings = np.bincount(chosen["suffix"], minlength=GROUPS)
    starts = [np.arange(end - n, end, CLASS_WORDS) for n, end in zip(endings, np.cumsum(endings))]
    starts = np.concatenate([*starts, len(chosen) + np.arange(GROUPS + 1)]).astype(np.int64)
    order = np.argsort(top["word"].to_numpy(np.int64))
    table = context.broadcast(WordTable(
        top["word"].to_numpy(np.int64)[order], top["n"].to_numpy(np.int64)[order], own[order], len(chosen)))
    ends = next((r.n for r in by_group if r.suffix == -1), 0)

    frequency = np.concatenate([chosen["n"].to_numpy(np.float64)[by_ending], group_counts[:GROUPS], [ends]]) + 1
    model = LogBilinear(frequency, vector_size, seed)
    train(training, table, model, total, steps, text_col)
    # Within a group a word has its count plus one, and one more share is kept for unknown words.
    group_total = np.log10(group_counts[:GROUPS] + group_words[:GROUPS] + 1)
    shared = context.broadcast((Normalised(model, starts), group_total))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        known, (follows, group_total) = table.value, shared.value
        log_counts = np.log10(np.append(known.counts, 0) + 1.0)
        for batch in batches:
            at = 0
            for part in ta.chunks(batch.column(2)):
                words = Words.of(part)
                texts, owner = words.texts, words.owner
                numbers, unique, first = ta.distinct(words.hashes)
                places = known.find(unique)
                units = known.units(places, words.groups[first])
                contexts, token_owner = with_contexts(units[numbers], words, known.own_words + GROUPS)
                grouped = units >= known.own_words
                within = np.where(grouped, log_counts[places] - group_total[np.maximum(units - known.own_words, 0)], 0.0)
                rare = places[numbers] < 0
                sums = lambda values: np.bincount(owner, values, texts)
                lengths = np.bincount(owner[rare], minlength=texts)
                columns = [
                    pa.array(np.arange(row, row + texts)), batch.column(0).slice(at, texts), batch.column(1).slice(at, texts),
                    pa.array(np.bincount(owner, minlength=texts).astype(np.int64) + 1),
                    pa.array(sums(~rare).astype(np.int64) + (ends > 0)),
                    pa.array(sums(log_counts[places][numbers]) + np.log10(ends + 1)),
                    pa.array(np.bincount(token_owner, follows(*contexts), texts) + sums(within[numbers])),
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()),
                                             pa.array(words.hashes[rare]))]
                yield pa.RecordBatch.from_arrays(columns, names)
                at, row = at + texts, row + texts

    names = ["row", "id", "held_out", "n_tokens", "n_known", "counts", "score", "rare"]
    kind = documents.schema[id_col].dataType.simpleString()
    rows = documents.select(F.col(id_col).alias("id"), (~F.coalesce(learn_from, F.lit(False))).alias("held_out"),
                            F.col(text_col).alias("text"))
    scored = cut_lineage(rows.mapInArrow(run, f"row long, id {kind}, held_out boolean, n_tokens long, n_known long, "
                                              "counts double, score double, rare array<long>"))
    # Counts of the words that are not in the broadcast table.
    rare = (
        scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
        .groupBy("row").agg(F.count(F.lit(1)).alias("found"), F.sum(F.log10(F.col("n") + 1.0)).alias("more")))
    more, found = F.coalesce("more", F.lit(0.0)), F.coalesce("found", F.lit(0))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("n_known") + found).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("counts") + more - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("score") + more).alias("score"))
