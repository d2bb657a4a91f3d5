"""Byte-level BPE encoding by speculation and verification, and decoding.

A word's tokens are first guessed by taking the longest vocabulary entry again
and again. A guess is right exactly when no merge would ever cross a boundary
between two guessed neighbours, and that depends on the two tokens alone. So
all neighbour pairs of a batch are checked together, with array operations: both
tokens of every pair are taken apart in step, last merge first, and at each step
the symbols that meet at the boundary are looked up among the merges. Words with
a failing pair, and only they, are merged step by step.

Each Python worker encodes a distinct word once and keeps its ids under the
word's 64-bit hash, in flat arrays of bounded size. Nothing is shuffled.

Defined results: a null text counts as empty (no ids, empty decoded text); a
special string inside a text becomes its special id and is decoded as that
string; repeated rows each get their row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.llm import text_arrays as ta
from itinera.llm.bpe_tables import BpeTables, byte_letters, parsed_tables, share_file, split_special
from itinera.llm.token_counts import merge_in_place

# Words whose ids a worker keeps, about 25 bytes each.
REMEMBERED_WORDS = 400_000
# Hashes below this stand for special strings.
SPECIAL_KEYS = 1 << 20
NEVER = np.int64(1 << 40)


class PairCheck:
    """Decide for pairs of tokens whether BPE keeps the boundary between them."""

    def __init__(self, tables: BpeTables):
        size = max(tables.ids.values()) + 1
        # For a merged token: the rank of the merge that makes it, and its two halves. Bytes have rank -1.
        self.born = np.full(size, -1, np.int64)
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        keys = np.empty(len(tables.merges), np.int64)
        for rank, (a, b) in enumerate(tables.merges):
            token = tables.ids[a + b]
            self.left[token], self.right[token], self.born[token] = tables.ids[a], tables.ids[b], rank
            keys[rank] = tables.ids[a] << 20 | tables.ids[b]
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]

    def merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        wanted = a << 20 | b
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NEVER)

    def holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """True where no merge crosses the boundary between token ``a`` and token ``b``."""
        good = np.ones(len(a), bool)
        live = np.arange(len(a))
        gone_a, gone_b = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(live):
            across = self.merge_rank(a, b)
            # Among equal ranks the leftmost pair merges first: inside a, then across, then inside b.
            crossed = (across < gone_a) & (across <= gone_b) & (across < NEVER)
            good[live[crossed]] = False
            born_a, born_b = self.born[a], self.born[b]
            keep = ~crossed & ((born_a >= 0) | (born_b >= 0))
            live, a, b, gone_a, gone_b, born_a, born_b = (
                x[keep] for x in (live, a, b, gone_a, gone_b, born_a, born_b))
            undo_a = born_a > born_b
            gone_a, gone_b = np.where(undo_a, born_a, gone_a), np.where(undo_a, gone_b, born_b)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return good


class WordStore:
    """Ids of words under the words' hashes, in three sorted flat arrays."""

    def __init__(self, special: Iterable[int]):
        ids = np.asarray(sorted(special), np.uint32)
        self.hashes, self.lengths, self.ids = ids.astype(np.uint64), np.ones(len(ids), np.int32), ids

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each hash, and whether it is there."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes

    def add(self, hashes: np.ndarray, words: list[list[int]], in_use: np.ndarray) -> None:
        """Add words; if that makes too many, words whose places are not ``in_use`` go first."""
        kept = np.arange(len(self.hashes))
        if len(kept) + len(words) > REMEMBERED_WORDS:
            kept = np.union1d(np.flatnonzero(self.hashes < SPECIAL_KEYS), in_use)
        lengths = np.concatenate([self.lengths[kept], np.fromiter(map(len, words), np.int32, len(words))])
        new = np.fromiter((t for word in words for t in word), np.uint32)
        ids = np.concatenate([ta.spread(self.ids, self.lengths, kept), new])
        hashes = np.concatenate([self.hashes[kept], hashes])
        order = np.argsort(hashes)
        self.hashes, self.lengths, self.ids = hashes[order], lengths[order], ta.spread(ids, lengths, order)


class BpeCodec:
    def __init__(self, tables: BpeTables):
        letters = byte_letters()
        values = {letter: byte for byte, letter in enumerate(letters)}
        self.special = tables.special
        self.check = PairCheck(tables)
        self.ranks, self.ids, self.letters = tables.ranks, tables.ids, letters
        self.token_bytes = [b""] * (max([*tables.ids.values(), *tables.special.values()]) + 1)
        for token, number in tables.ids.items():
            self.token_bytes[number] = bytes(values[c] for c in token)
        for token, number in tables.special.items():
            self.token_bytes[number] = token.encode()
        self.by_bytes = {self.token_bytes[n]: n for n in tables.ids.values()}
        # Entries that merging does not rebuild from their own bytes are never the right guess.
        for piece in [p for p, n in self.by_bytes.items() if len(p) > 1 and self.merge(p) != [n]]:
            del self.by_bytes[piece]
        self.longest: dict[bytes, int] = {}
        for piece in self.by_bytes:
            self.longest[piece[:2]] = max(self.longest.get(piece[:2], 1), len(piece))
        self.known = WordStore(tables.special.values())

    def guess(self, word: bytes) -> list[int]:
        """The longest known token at each place in turn."""
        found, at, table = [], 0, self.by_bytes
        while at < len(word):
            for end in range(min(len(word), at + self.longest.get(word[at:at + 2], 1)), at, -1):
                token = table.get(word[at:end])
                if token is not None:
                    found.append(token)
                    at = end
                    break
        return found

    def merge(self, word: bytes) -> list[int]:
        """Exact merging of one word."""
        symbols = [self.letters[b] for b in word]
        merge_in_place(symbols, self.ranks)
        return [self.ids[s] for s in symbols if s]

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        guesses = [self.guess(w) for w in words]
        lengths = np.fromiter(map(len, guesses), np.int64, len(guesses))
        flat = np.fromiter((t for g in guesses for t in g), np.int64, int(lengths.sum()))
        owner = np.repeat(np.arange(len(words)), lengths)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, numbers = np.unique(flat[inside] << 20 | flat[inside + 1], return_inverse=True)
        good = self.check.holds(pairs >> 20, pairs & ((1 << 20) - 1))[numbers]
        for wrong in np.unique(owner[inside[~good]]).tolist():
            guesses[wrong] = self.merge(words[wrong])
        return guesses

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and the number of ids of each text."""
        return encode_texts(texts, self.special, self.known, self.encode_words)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


def encode_texts(texts: list[str | None], special: dict[str, int], known: WordStore,
                 encode_words: Callable[[list[bytes]], list[list[int]]]) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts of byte-level BPE through their distinct words.

    ``known`` keeps the ids of words seen before; ``encode_words`` gives those of new ones.
    """
    pieces, owners = [], []
    for i, text in enumerate(texts):
        parts = split_special(text, special) if text and "<|" in text else [text or ""]
        pieces += parts
        owners += [i] * len(parts)
    codes, bounds = ta.code_points(pieces)
    starts = ta.byte_level_starts(codes, bounds)
    if not len(starts):
        return np.empty(0, np.uint32), np.zeros(len(texts), np.int64)
    hashes = ta.code_point_hashes(codes, starts)
    if len(pieces) > len(texts):
        # A special string is one word with its own id, whatever its characters are.
        begins = dict(zip(bounds[:-1].tolist(), range(len(pieces))))
        whole = [begins[b] for b in bounds[:-1].tolist() if pieces[begins[b]] in special]
        inside = np.zeros(len(codes), bool)
        for p in whole:
            inside[bounds[p] + 1:bounds[p + 1]] = True
        keep = ~inside[starts]
        starts, hashes = starts[keep], hashes[keep]
        for p in whole:
            hashes[np.searchsorted(starts, bounds[p])] = special[pieces[p]]
    ends = np.append(starts[1:], len(codes))
    numbers, unique, first = ta.distinct(hashes)
    at, there = known.find(unique)
    if not there.all():
        joined = "".join(pieces)
        words = [joined[starts[i]:ends[i]].encode() for i in first[~there].tolist()]
        known.add(unique[~there], encode_words(words), at[there])
        at, _ = known.find(unique)
    at = at[numbers]
    ids = ta.spread(known.ids, known.lengths, at)
    owner = np.asarray(owners)[np.searchsorted(bounds, starts, "right") - 1]
    return ids, np.bincount(owner, known.lengths[at], len(texts)).astype(np.int64)


@lru_cache(maxsize=1)
def worker_codec(text: str) -> BpeCodec:
    """The codec of a vocabulary file's text, built once per Python worker."""
    return BpeCodec(parsed_tables(text))


def encode_and_decode(documents: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                      with_ids: bool = False) -> DataFrame:
    """Per document the number of ids, digests of the ids and of the text decoded from them.

    ``ids_sha256`` is over the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` over the decoded text in UTF-8. ``with_ids`` adds the
    ids themselves as ``ids``.
    """
    vocabulary = share_file(documents.sparkSession, tokenizer_file)
    names = ["id", "n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * with_ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(vocabulary.value)
        for batch in batches:
            at = 0
            for part in ta.chunks(batch.column(1)):
                ids, lengths = codec.encode(part.to_pylist())
                ends = np.cumsum(lengths)
                own = np.split(ids, ends[:-1])
                columns = [
                    batch.column(0).slice(at, len(part)),
                    pa.array(lengths),
                    pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in own]),
                    pa.array([hashlib.sha256(codec.decode(x).encode()).hexdigest() for x in own]),
                ]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), ids.astype(np.int32)))
                at += len(part)
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = documents.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
