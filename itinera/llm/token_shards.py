"""Token ids of documents as binary shard files with keyed access.

Documents are range-partitioned and sorted by key, so the shards in order hold
all ids in ascending key order. Each task streams its documents into one file:

    ids        raw little-endian unsigned integers, 2 bytes each (4 for ids beyond 65,535)
    ends       one int64 per document: ids in this file up to and including it
    keys       one int64 per document, in the same order (0 for a null key)
    words, ranks, levels   the minimal perfect hash (see ``PerfectHash``)
    prints, numbers        per hash slot a 32-bit fingerprint and the document's number
    trailer    eight int64: magic, bytes per id, and the lengths of the sections

A lookup hashes the key to its slot, compares the fingerprint, and reads the
document's ids at its offset: constant time whatever the file holds, and no
search over keys. Files go through pyarrow's file systems (local paths and
``file:``, ``hdfs:``, ``s3:`` or ``gs:`` addresses). A repeated or retried task
writes another file; the manifest table names the files that count.

Defined results: a null text has only the end id; rows with a null key come
first and can be read in order but not looked up; of rows that share a key, a
lookup finds the first; an empty table gives no files and an empty manifest.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itinera.llm import text_arrays as ta
from itinera.llm.bpe_codec import WordStore, encode_texts
from itinera.llm.bpe_tables import share_file
from itinera.session import cut_lineage, run_dir

MAGIC = 0x53444953
READ_IDS = 2_000_000
READ_DOCUMENTS = 10_000


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys, about three bits a key plus rank counts.

    Each level hashes the keys left over into twice as many places. A key alone
    in its place sets that bit and is done; the others go on to the next level.
    A key's slot is the number of set bits before its own.
    """

    def __init__(self, words: np.ndarray, ranks: np.ndarray, levels: np.ndarray):
        self.words, self.ranks, self.levels = words, ranks, levels

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        parts, levels = [], []
        while len(keys):
            places = 64 * -(-2 * len(keys) // 64)
            at = cls._place(keys, len(levels), places)
            alone = np.bincount(at, minlength=places) == 1
            parts.append(np.packbits(alone, bitorder="little").view("<u8"))
            levels.append(places)
            keys = keys[~alone[at]]
        words = np.concatenate([np.empty(0, np.uint64), *parts])
        counts = np.bitwise_count(words).astype(np.int64)
        return cls(words, np.cumsum(counts) - counts, np.asarray(levels, np.int64))

    @staticmethod
    def _place(keys: np.ndarray, level: int, places: int) -> np.ndarray:
        return (ta.mix(keys + np.uint64(level + 1) * np.uint64(0xD1342543DE82EF95 >> 8)) % np.uint64(places)
                ).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; -1, or any slot, for a key that was not there when the hash was built."""
        found = np.full(len(keys), -1, np.int64)
        base = 0
        for level, places in enumerate(self.levels.tolist()):
            left = np.flatnonzero(found < 0)
            at = base + self._place(keys[left], level, places)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            before = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[hit]] = (self.ranks[at >> 6] + before)[hit]
            base += places
        return found


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (ta.mix(keys ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)).astype(np.uint32)


class ShardWriter:
    """Appends documents to one shard file and finishes it with its index."""

    def __init__(self, address: str, wide: bool):
        system, path = fs.FileSystem.from_uri(address)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.file = system.open_output_stream(path)
        self.type = np.dtype("<u4" if wide else "<u2")
        self.lengths: list[np.ndarray] = []
        self.keys: list[np.ndarray] = []
        self.nulls = 0

    def append(self, keys: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.file.write(ids.astype(self.type).tobytes())
        self.nulls += keys.null_count
        self.keys.append(np.asarray(pa.compute.fill_null(keys, 0), np.int64))
        self.lengths.append(lengths)

    def close(self) -> tuple[int, int]:
        """Write the index; the numbers of documents and of ids."""
        ends, keys = np.cumsum(np.concatenate(self.lengths)), np.concatenate(self.keys)
        unique, first = np.unique(keys[self.nulls:], return_index=True)
        unique = unique.view(np.uint64)
        index = PerfectHash.build(unique)
        slots = index.slots(unique)
        prints, numbers = np.empty(len(unique), np.uint32), np.empty(len(unique), np.int64)
        prints[slots], numbers[slots] = _fingerprints(unique), first + self.nulls
        for part in (ends, keys, index.words, index.ranks, index.levels, prints, numbers):
            self.file.write(part.tobytes())
        trailer = [MAGIC, self.type.itemsize, int(ends[-1]), len(keys), len(index.words), len(index.levels),
                   len(unique), self.nulls]
        self.file.write(np.asarray(trailer, "<i8").tobytes())
        self.file.close()
        return len(keys), int(ends[-1])


class TokenShard:
    """One shard file, opened for keyed and sequential reads."""

    def __init__(self, address: str):
        system, path = fs.FileSystem.from_uri(address)
        self.file = system.open_input_file(path)
        size = self.file.size()
        magic, width, ids, documents, words, levels, unique, self.nulls = np.frombuffer(
            self.file.read_at(64, size - 64), "<i8").tolist()
        if magic != MAGIC:
            raise ValueError(f"{address} is not a token shard")
        self.type = np.dtype(f"<u{width}")
        at = ids * width

        def section(kind: str, length: int) -> np.ndarray:
            nonlocal at
            count = length * np.dtype(kind).itemsize
            at += count
            return np.frombuffer(self.file.read_at(count, at - count), kind)

        self.ends, self.keys = section("<i8", documents), section("<i8", documents)
        self.index = PerfectHash(section("<u8", words), section("<i8", words), section("<i8", levels))
        self.prints, self.numbers = section("<u4", unique), section("<i8", unique)

    def __len__(self) -> int:
        return len(self.ends)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key's document in this shard, -1 where no fingerprint agrees."""
        keys = np.asarray(keys, np.int64).view(np.uint64)
        if not len(self.numbers):
            return np.full(len(keys), -1, np.int64)
        slots = self.index.slots(keys)
        return np.where((slots >= 0) & (self.prints[slots] == _fingerprints(keys)), self.numbers[slots], -1)

    def ids(self, first: int, last: int) -> np.ndarray:
        """Ids of the documents numbered ``first`` to ``last`` (exclusive)."""
        begin = int(self.ends[first - 1]) if first else 0
        width = self.type.itemsize
        return np.frombuffer(self.file.read_at((int(self.ends[last - 1]) - begin) * width, begin * width), self.type)

    def get(self, key: int) -> np.ndarray | None:
        """The ids stored under ``key``, or None."""
        number = int(self.find(np.asarray([key]))[0])
        return None if number < 0 else self.ids(number, number + 1)


    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Key, number of ids before it in this file, and ids of every document, in order of keys.

        Each key is looked up in the index; only null keys and the later rows of a
        repeated key, which the index does not lead to, are taken by their place.
        """
        numbers = np.arange(len(self))
        listed = numbers >= self.nulls
        listed[self.nulls + 1:] &= self.keys[self.nulls + 1:] != self.keys[self.nulls:-1]
        numbers[listed] = self.find(self.keys[listed])
        if (numbers < 0).any():
            raise ValueError("the index of a token shard misses stored keys")
        ends = self.ends[numbers]
        begins = np.concatenate([[0], self.ends])[numbers]
        first = 0
        while first < len(self):
            # Neighbours lie side by side, so one read serves as many of them as READ_IDS allows.
            last = max(first + 1, int(np.searchsorted(np.cumsum(ends[first:] - begins[first:]), READ_IDS, "right")) + first)
            low, high = int(begins[first:last].min()), int(ends[first:last].max())
            width = self.type.itemsize
            data = np.frombuffer(self.file.read_at((high - low) * width, low * width), self.type)
            for at in range(first, last):
                key = None if at < self.nulls else int(self.keys[at])
                yield key, int(begins[at]), data[begins[at] - low:ends[at] - low]
            first = last


class LibraryEncoder:
    """Ids as the ``tokenizers`` library gives them, asked once per distinct word."""

    def __init__(self, text: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(text)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = {t.content: n for n, t in self.library.get_added_tokens_decoder().items()}
        self.wide = self.library.get_vocab_size() > 1 << 16
        self.known = WordStore(self.special.values())

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        return [e.ids for e in self.library.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        return encode_texts(texts, self.special, self.known, self.encode_words)


@lru_cache(maxsize=1)
def _worker_encoder(text: str) -> LibraryEncoder:
    return LibraryEncoder(text)


def write_shards(documents: DataFrame, tokenizer_file: str, folder: str | None = None, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the documents' ids, each followed by ``end_id``; the manifest.

    The manifest has a row per file in ascending key order: ``shard``,
    ``path``, ``documents``, ``ids`` and ``start``, the number of ids in all
    files before it. Files go to ``folder``, a new shared one by default.
    """
    spark = documents.sparkSession
    vocabulary = share_file(spark, tokenizer_file)
    folder = folder or run_dir(spark, "token-shards")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = _worker_encoder(vocabulary.value)
        shard = TaskContext.get().partitionId()
        path = f"{folder}/shard-{shard:06d}-{uuid.uuid4().hex[:8]}.ids"
        writer = None
        for batch in batches:
            at = 0
            for part in ta.chunks(batch.column(1)):
                ids, lengths = encoder.encode(part.to_pylist())
                writer = writer or ShardWriter(path, encoder.wide or end_id >= 1 << 16)
                writer.append(batch.column(0).slice(at, len(part)), np.insert(ids, np.cumsum(lengths), end_id),
                              lengths + 1)
                at += len(part)
        if writer:
            count, ids = writer.close()
            yield pa.RecordBatch.from_pylist([{"shard": shard, "path": path, "documents": count, "ids": ids}])

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    written = rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(
        run, "shard long, path string, documents long, ids long")
    # One row per file, so a single ordered window over the manifest stays small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return cut_lineage(written).withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_shards(manifest: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Every stored document by its key: ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``."""
    files = manifest.count()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = TokenShard(row["path"]).documents()
                while part := [(key, row["start"] + begin, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                               for key, begin, ids in islice(found, READ_DOCUMENTS)]:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, pa.int64()) for column in zip(*part)], ["id", "start", "n_tokens", "ids_crc32"])

    return manifest.select("path", "start").repartition(max(1, files)).mapInArrow(
        run, "id long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_col)

