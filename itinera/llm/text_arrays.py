"""Split many texts into words with array operations, and name each word by a 64-bit hash.

Texts of a batch are laid end to end in one array. Class changes between
neighbouring characters give the word starts, and one segmented sum gives every
word's hash, so no Python object is made per word. Callers then work once per
distinct word and spread the outcome back over the text. Batches are cut into
chunks of a bounded number of characters; a longer text is a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

LETTER, NUMBER, SPACE, OTHER = 0, 1, 2, 3
CHUNK_BYTES = 1_500_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values; different inputs keep different outputs."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(length: int) -> np.ndarray:
    """The first ``length`` powers of the hash base, kept between calls."""
    global _powers
    while len(_powers) < length:
        _powers = np.concatenate([_powers, _powers * (_powers[-1:] * _BASE)])
    return _powers


@lru_cache(maxsize=1)
def character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Per code point, its class (letter, number, white space or other) and its hash value."""
    import regex

    alphabet = "".join(map(chr, range(0x110000)))
    kinds = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for match in regex.finditer(pattern, alphabet):
            kinds[match.start():match.end()] = kind
    return kinds, mix(np.arange(1, 0x110001, dtype=np.uint64))


@lru_cache(maxsize=1)
def byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """Per byte, whether it is blank (space, tab to carriage return) and its hash value (0 for blanks)."""
    blank = np.zeros(256, bool)
    blank[[0x20, *range(0x09, 0x0E)]] = True
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[blank] = 0
    return blank, values


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Slices of a string column of at most ``limit`` bytes each, or one text where that is longer."""
    sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(column), 0), np.int64)
    start, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > limit:
            yield column.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < len(column):
        yield column.slice(start)


def segment_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash for each segment that begins at ``starts`` and runs to the next start."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = np.diff(starts, append=len(values))
    place = np.arange(starts[0], len(values)) - np.repeat(starts, lengths)
    return mix(np.add.reduceat(values[starts[0]:] * powers(int(lengths.max()))[place], starts - starts[0]))


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of each element among the distinct ones, the distinct hashes, and where each first occurs."""
    numbers, unique = pd.factorize(hashes)
    first = np.empty(len(unique), np.int64)
    first[numbers[::-1]] = np.arange(len(hashes) - 1, -1, -1)
    return numbers, unique, first


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, each followed by a line feed, and the text boundaries. Null is empty."""
    parts = pa.compute.fill_null(column.cast(pa.large_binary()), b"").to_pylist()
    data = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)
    return data, np.cumsum([0, *(len(p) + 1 for p in parts)])


def blank_separated_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each maximal run of bytes that are not blank; ``data`` ends with a blank."""
    blank, values = byte_tables()
    edges = np.flatnonzero(np.diff(~blank[data], prepend=False))
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, segment_hashes(values[data], starts)


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts end to end, and the text boundaries."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.cumsum([0, *map(len, texts)])


def _split_contractions(codes: np.ndarray, start: np.ndarray, first: np.ndarray) -> None:
    """Make 's 't 'm 'd 're 've 'll words of their own where a quote begins a word."""
    quotes = np.flatnonzero((codes == ord("'")) & start[:-1] & ~first[1:])
    padded = np.append(codes, [0, 0])
    one, two = padded[quotes + 1], padded[quotes + 2]
    same_text = ~np.append(first, True)[quotes + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.zeros(len(quotes), bool)
    for pair in ("re", "ve", "ll"):
        long |= (one == ord(pair[0])) & (two == ord(pair[1])) & same_text
    for found, length in ((quotes[short], 2), (quotes[long], 3)):
        start[found + 1] = False
        start[found + length] = True


def _class_runs(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    kind = character_tables()[0][codes]
    first = np.zeros(len(codes) + 1, bool)
    first[bounds] = True
    start = first.copy()
    start[1:-1] |= kind[1:] != kind[:-1]
    return kind, first, start


def byte_level_starts(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Word starts of byte-level BPE: a word keeps one space before it; other white space stands alone."""
    if not len(codes):
        return np.empty(0, np.int64)
    kind, first, start = _class_runs(codes, bounds)
    last_blank = (kind == SPACE) & start[1:] & ~first[1:]
    start[:-1] |= last_blank
    start[1:] &= ~(last_blank & (codes == ord(" ")))
    _split_contractions(codes, start, first)
    return np.flatnonzero(start[:-1])


def word_level_starts(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Word starts of word-level BPE: letters in runs, digits one by one, white space as separate runs."""
    if not len(codes):
        return np.empty(0, np.int64)
    kind, first, start = _class_runs(codes, bounds)
    start[:-1] |= kind == NUMBER
    _split_contractions(codes, start, first)
    return np.flatnonzero(start[:-1])


def code_point_hashes(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return segment_hashes(character_tables()[1][codes], starts)


def spread(flat: np.ndarray, lengths: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Concatenate the pieces of ``flat`` (``lengths`` long each) in the order of ``numbers``."""
    begins = np.cumsum(lengths) - lengths
    counts = lengths[numbers]
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.arange(total) + np.repeat(begins[numbers] - (ends - counts), counts)]
