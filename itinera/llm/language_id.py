"""Identify the language of texts with a string kernel.

Two texts are alike if the same short byte strings (lengths 1 to 3, a blended
spectrum) occur in both; how often does not matter. The kernel is the squared
cosine of the two sets. Nyström landmarks, a few texts of each language, stand
for the whole kernel: a text is described by its likeness to them. One ridge
regression per language against the rest then gives the scores.

The scores say which known language is nearest, not whether it is near. That a
text is in a known language at all is decided on the strings of its words: most
of them must be usual in one language. How many is learned from labelled texts
that are kept out when the usual strings are gathered. Words with digits and
signs don't count, so keys, numbers and mark-up don't make a text foreign.

Scoring is two matrix products per batch and shuffles nothing. Training uses at
most about ``per_language`` labelled texts of each language, chosen among all labelled
rows by the hash of id and text; their sets of strings are 2 KB each. Rows repeated with the same id and text count once.

Defined results: a text that is null or has no letter is ``und`` with score 0 and not known;
without any labelled text, everything is ``und``; repeated rows each get their row; where other
columns are returned too, those named like a result are replaced by it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.operators.joins import join_dimension

HASH_BITS = 13
UNKNOWN = "und"
ROWS = 512
# A string is usual in a language if this share of its texts have it.
USUAL = 0.03
# Texts may have this much less of a language's usual strings than 99 of 100 labelled ones have.
SLACK = 0.8
DIGIT, BLANK = 1, 32
# Letters (all bytes of other scripts count as such) stay, digits are marked, all else separates words.
WORD_BYTES = np.full(256, BLANK, np.uint8)
WORD_BYTES[ord("0"):ord("9") + 1] = DIGIT
WORD_BYTES[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
WORD_BYTES[128:] = np.arange(128, 256)


def lower_bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)


def only_words(data: np.ndarray) -> np.ndarray:
    """The words without digits, with one blank before, between and after them."""
    data = np.concatenate([[BLANK], WORD_BYTES[data], [BLANK]]).astype(np.uint8)
    blank = data == BLANK
    word = np.cumsum(blank)
    data = data[blank | (np.bincount(word, data == DIGIT) == 0)[word]]
    blank = data == BLANK
    return data[np.append(True, ~(blank[1:] & blank[:-1]))]


def presence(data: np.ndarray) -> np.ndarray:
    """Which hashed byte strings of length 1 to 3 occur in the bytes of a text."""
    data = data.astype(np.uint32)
    found = np.zeros(1 << HASH_BITS, bool)
    hashes = data * np.uint32(2654435761)
    found[hashes >> np.uint32(32 - HASH_BITS)] = True
    for length in (2, 3):
        hashes = (hashes[:-1] ^ data[length - 1:] * np.uint32(40503 * length)) * np.uint32(2246822519)
        found[hashes >> np.uint32(32 - HASH_BITS)] = True
    return found


def unit_rows(sets: np.ndarray) -> np.ndarray:
    rows = sets.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass
class KernelModel:
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray
    usual: np.ndarray
    least: np.ndarray

    def scores(self, sets: np.ndarray) -> np.ndarray:
        """Regression value of each row (near 1: this language, near -1: another) for each language."""
        return (unit_rows(sets) @ self.landmarks.T) ** 2 @ self.weights

    def known(self, word_sets: np.ndarray) -> np.ndarray:
        """Whether enough of the strings of each row's words are usual in one language."""
        return (usual_share(word_sets, self.usual) >= self.least).any(axis=1)


def usual_share(word_sets: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """For each row and language, the share of the row's strings that are usual in the language."""
    rows = word_sets.astype(np.float32)
    return rows @ usual.T / np.maximum(rows.sum(axis=1, keepdims=True), 1)


def usual_strings(word_sets: np.ndarray, languages: np.ndarray, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each language's usual strings, and the least share of them that a text in it has.

    Every fifth text of a language is held out to find that share. Languages with
    fewer than five texts take the middle share of the others.
    """
    usual, least = np.zeros((len(names), word_sets.shape[1]), np.float32), np.full(len(names), np.nan)
    for at, name in enumerate(names):
        own = np.flatnonzero(languages == name)
        held_out = np.arange(len(own)) % 5 == 4
        usual[at] = word_sets[own[~held_out]].mean(axis=0) >= USUAL
        if held_out.any():
            least[at] = SLACK * np.quantile(usual_share(word_sets[own[held_out]], usual[at:at + 1]), 0.01)
    found = least[~np.isnan(least)]
    return usual, np.where(np.isnan(least), np.median(found) if len(found) else 0.0, least)


def fit_kernel_model(sets: np.ndarray, word_sets: np.ndarray, languages: np.ndarray, landmarks: int = 192,
                     ridge: float = 0.1) -> KernelModel:
    names = sorted(set(languages.tolist()))
    own = [np.flatnonzero(languages == name)[:max(1, landmarks // len(names))] for name in names]
    rows = unit_rows(sets)
    marks = rows[np.concatenate(own)]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64) ** 2)
    keep = values > 1e-6 * values.max()
    whiten = vectors[:, keep] / np.sqrt(values[keep])
    described = (rows @ marks.T).astype(np.float64) ** 2 @ whiten
    # Each language weighs the same, however many texts it has.
    weight = np.asarray([1 / (languages == name).sum() for name in names])[np.searchsorted(names, languages)] * len(rows)
    wanted = np.where(languages[:, None] == np.asarray(names)[None, :], 1.0, -1.0)
    left = described.T @ (described * weight[:, None]) + ridge * np.eye(described.shape[1])
    solved = np.linalg.solve(left, described.T @ (wanted * weight[:, None]))
    return KernelModel(names, marks, (whiten @ solved).astype(np.float32), *usual_strings(word_sets, languages, names))


def train(documents: DataFrame, learn_from: Column | None = None, per_language: int = 1000, id_col: str = "doc_id",
          text_col: str = "text", lang_col: str = "lang") -> KernelModel | None:
    """A model from the labelled rows that ``learn_from`` admits; None if there is none."""
    labelled = documents.filter(F.col(text_col).rlike(r"\p{L}") & F.col(lang_col).isNotNull())
    if learn_from is not None:
        labelled = labelled.filter(learn_from)
    labelled = labelled.select(
        F.xxhash64(id_col, text_col).alias("draw"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    # Sketches count each language's texts, so no text moves and no language fills a task.
    counts = labelled.groupBy("lang").agg(F.approx_count_distinct("draw").alias("n"))
    share = F.pmod("draw", F.lit(1 << 20))
    sample = join_dimension(labelled, counts, "lang").filter(share * F.col("n") < per_language << 20)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [lower_bytes(text) for text in batch.column(2).to_pylist()]
            sets = [np.packbits([presence(data), presence(only_words(data))]).tobytes() for data in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sets, pa.binary())],
                                             ["draw", "lang", "found"])

    rows = sample.select("draw", "lang", "text").mapInArrow(
        run, "draw long, lang string, found binary").distinct().orderBy("draw", "lang", "found").toPandas()
    if rows.empty:
        return None
    sets = np.unpackbits(np.frombuffer(b"".join(rows["found"]), np.uint8)).reshape(len(rows), 2, -1)
    return fit_kernel_model(sets[:, 0], sets[:, 1], rows["lang"].to_numpy(object).astype(str))


def _judge(model: KernelModel | None, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest language, its score, and whether the text is in a language of the model, for each text."""
    import regex

    letter = regex.compile(r"\p{L}")
    best, score, known = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.zeros(len(texts), bool)
    written = [i for i, t in enumerate(texts) if t and letter.search(t)] if model else []
    if written:
        data = [lower_bytes(texts[i]) for i in written]
        values = model.scores(np.stack([presence(x) for x in data]))
        best[written] = np.asarray(model.languages, object)[values.argmax(axis=1)]
        score[written] = np.clip((values.max(axis=1) + 1) / 2, 0, 1)
        known[written] = model.known(np.stack([presence(only_words(x)) for x in data]))
    return best, score, known


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            yield batch.slice(first, ROWS)


def _columns(rows: DataFrame) -> list[str]:
    return [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema]


def predict(documents: DataFrame, model: KernelModel | None, id_col: str = "doc_id", text_col: str = "text",
            keep: bool = False) -> DataFrame:
    """Per document ``lang_pred``, the nearest language, ``score`` (0 to 1) and ``known``, whether it is in that or
    another language of the model at all; ``keep`` also returns the other columns."""
    results = ["lang_pred", "score", "known"]
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in results] if keep else [F.col(id_col)]
    rows = documents.select(*kept, F.col(text_col).alias("__text"))
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            best, score, known = _judge(shared.value, part.columns[-1].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], pa.array(best, pa.string()), pa.array(score), pa.array(known)],
                [*part.schema.names[:-1], *results])

    return rows.mapInArrow(run, ", ".join([*_columns(rows)[:-1], "lang_pred string", "score double", "known boolean"]))


def in_known_languages(documents: DataFrame, model: KernelModel | None, text_col: str = "text") -> DataFrame:
    """The documents, all columns as they are, whose texts are in one of the model's languages."""
    place, shared = documents.columns.index(text_col), documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            yield part.filter(pa.array(_judge(shared.value, part.column(place).to_pylist())[2]))

    return documents.mapInArrow(run, ", ".join(_columns(documents)))
