"""Token counts of whole texts under a word-level BPE vocabulary, without producing token ids.

BPE joins the adjacent pair of lowest rank until no pair has a rank. Each join
takes one symbol away, so a word's token count is its number of bytes minus the
number of joins. The joins run on a heap of ranked pairs over a linked list of
symbols: a stale heap entry (one whose symbols changed since) is skipped, so a
word of n bytes takes O(n log n) steps, whatever its length.

Words repeat, so each Python worker counts a distinct word once and keeps the
result under the word's 64-bit hash. Nothing is shuffled: a document's count
needs only its text.

Defined results: a null text counts as empty (0 bytes, 0 tokens); a special
string of the vocabulary inside a text counts as one token; repeated rows each
get their row; columns other than the id and the text are ignored.
"""

from __future__ import annotations

import heapq
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.llm import text_arrays as ta
from itinera.llm.bpe_tables import BpeTables, byte_letters, parsed_tables, share_file, split_special

# Distinct words a worker remembers before it starts afresh; only speed depends on it.
REMEMBERED_WORDS = 1_000_000


def merge_in_place(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Join all ranked pairs, lowest rank first and leftmost among equals; the number of joins.

    A joined pair stays at its first place; its second place becomes an empty string.
    """
    n = len(symbols)
    following, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[p], i, p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks]
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, left, pair = heapq.heappop(heap)
        right = following[left]
        if right >= n or symbols[left] != pair[0] or symbols[right] != pair[1]:
            continue
        merges += 1
        symbols[left], symbols[right] = pair[0] + pair[1], ""
        after = following[left] = following[right]
        if after < n:
            before[after] = left
            if (p := (symbols[left], symbols[after])) in ranks:
                heapq.heappush(heap, (ranks[p], left, p))
        if (previous := before[left]) >= 0 and (p := (symbols[previous], symbols[left])) in ranks:
            heapq.heappush(heap, (ranks[p], previous, p))
    return merges


def normalised(text: str) -> str:
    """Composed characters in lower case, each character by itself (capital sigma always gives σ)."""
    text = text if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ")
    return text.lower()


class TokenCounter:
    def __init__(self, tables: BpeTables):
        self.tables = tables
        self.letters = byte_letters()
        self.known: dict[int, int] = {}

    def count_word(self, word: str) -> int:
        symbols = [self.letters[b] for b in word.encode()]
        symbols[-1] += self.tables.word_end
        return len(symbols) - merge_in_place(symbols, self.tables.ranks)

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text."""
        pieces, owners, specials = [], [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            parts = [text or ""]
            if "<|" in parts[0]:
                parts = split_special(parts[0], self.tables.special)
                specials[i] = len(parts) // 2
            pieces += map(normalised, parts[::2])
            owners += [i] * len(parts[::2])
        codes, bounds = ta.code_points(pieces)
        starts = ta.word_level_starts(codes, bounds)
        if not len(starts):
            return specials
        ends = np.append(starts[1:], len(codes))
        numbers, unique, first = ta.distinct(ta.code_point_hashes(codes, starts))
        kinds = ta.character_tables()[0][codes[starts[first]]]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        counts = np.zeros(len(unique), np.int64)
        joined = "".join(pieces)
        for i, (key, at, kind) in enumerate(zip(unique.tolist(), first.tolist(), kinds.tolist())):
            if kind != ta.SPACE:
                found = self.known.get(key)
                if found is None:
                    found = self.known[key] = self.count_word(joined[starts[at]:ends[at]])
                counts[i] = found
        owner = np.asarray(owners)[np.searchsorted(bounds, starts, "right") - 1]
        return specials + np.bincount(owner, counts[numbers], len(texts)).astype(np.int64)


_counters: dict[int, TokenCounter] = {}


def _worker_counter(text: str) -> TokenCounter:
    tables = parsed_tables(text)
    return _counters.setdefault(id(tables), TokenCounter(tables))


def count_tokens(documents: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 2048) -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens)."""
    vocabulary = share_file(documents.sparkSession, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _worker_counter(vocabulary.value)
        for batch in batches:
            counts = [counter.count(part.to_pylist()) for part in ta.chunks(batch.column(1))]
            sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(1)), 0).cast(pa.int64())
            tokens = pa.array(np.concatenate([np.empty(0, np.int64), *counts]))
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, tokens], ["id", "n_bytes", "n_tokens"])

    kind = documents.schema[id_col].dataType.simpleString()
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long").select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
