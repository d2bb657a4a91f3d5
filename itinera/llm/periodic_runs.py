"""Find stretches of text that repeat themselves with a period, and collapse them.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are identical), at least ``max(6, 4 * q)`` words long, that no neighbouring
word extends. All runs of a batch of texts are found together with array operations:

- *Small periods*, under eight words: the words are compared with themselves,
  shifted by each period.
- *Larger periods*, from ``t`` to ``2 * t`` for ``t`` = 8, 16, 32, ...: among the
  windows of ``t`` words, hashes select positions whose window is the smallest one
  nearby. Whether a position is selected depends on the ``2 * t`` words after it
  alone, so a run that repeats those words repeats the selection, and every stretch
  of ``t`` words in it has one. Two neighbouring selected positions with equal
  words after them propose their distance as a period. Proposals are joined, and
  compared word by word at their ends. In stretches with a much smaller period every
  repetition would be selected; those runs are known from earlier passes, so windows
  inside them are left out.

About ``n / t`` positions are selected of ``n`` words, so the work grows with
``n * log(n)``, also for one very long text. Windows get exact numbers, built from
those of their halves, not hashes that might collide. Nothing is shuffled.

Defined results: a null text has no words and no runs; repeated rows each get
their row; other columns are not returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.llm import text_arrays as ta

SHORTEST, LEAST_EXPONENT = 6, 4
# Periods below this are compared directly.
DIRECT = 8


def _direct_runs(words: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest stretches in which words ``period`` apart are equal."""
    same = np.zeros(len(words) + 2 - period, bool)
    same[1:-1] = words[period:] == words[:-period]
    edges = np.flatnonzero(same[1:] != same[:-1])
    return edges[::2], edges[1::2] + period


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring values, from running minima of blocks in both directions."""
    blocks = np.pad(values, (0, -len(values) % width), constant_values=np.iinfo(values.dtype).max).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:len(values) - width + 1], ahead[width - 1:len(values)])


def _joined_windows(names: np.ndarray, width: int) -> np.ndarray:
    """Numbers of windows twice as long, equal for equal windows, from the numbers of the windows of ``width`` words."""
    return pd.factorize(names[:-width].astype(np.int64) << 32 | names[width:])[0]


def _selected(names: np.ndarray, width: int, periodic: np.ndarray) -> np.ndarray:
    """Positions where the first or last of the next ``width + 1`` windows has the smallest hash of them."""
    hashes = ta.mix(names + 1)
    hashes[periodic] = np.iinfo(np.uint64).max
    if len(hashes) <= width:
        return np.empty(0, np.int64)
    smallest = _window_minimum(hashes, width + 1)
    chosen = (smallest == hashes[:-width]) | (smallest == hashes[width:])
    return np.flatnonzero(chosen & (smallest < np.iinfo(np.uint64).max))


def _matching(words: np.ndarray, at: np.ndarray, apart: np.ndarray, width: int, step: int) -> np.ndarray:
    """How many words from ``at`` on, up to ``width``, equal those ``apart`` further; ``step`` is 1 or -1."""
    found = np.empty(len(at), np.int64)
    rows = max(1, 1_000_000 // width)
    for first in range(0, len(at), rows):
        part = slice(first, first + rows)
        one = at[part, None] + np.arange(width) * step
        two = one + apart[part, None]
        inside = (one >= 0) & (two < len(words))
        differ = ~inside | (words[np.where(inside, one, 0)] != words[np.where(inside, two, 0)])
        found[part] = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    return found


def _proposed_runs(words: np.ndarray, contexts: np.ndarray, selected: np.ndarray, width: int) -> np.ndarray:
    """Runs (start, end, period) whose period is at least ``width`` and less than twice that."""
    selected = selected[selected < len(contexts)]
    order = np.argsort(contexts[selected], kind="stable")
    own = selected[order]
    apart = np.diff(own)
    good = (contexts[own[1:]] == contexts[own[:-1]]) & (apart >= width) & (apart < 2 * width)
    at, apart = own[:-1][good], apart[good]
    order = np.lexsort((at, apart))
    at, apart = at[order], apart[order]
    if not len(at):
        return np.empty((0, 3), np.int64)
    # Neighbouring proposals of one period that touch are one stretch of equal words.
    first = np.append(True, (apart[1:] != apart[:-1]) | (at[1:] > at[:-1] + 2 * width))
    begins, ends = at[first], at[np.append(first[1:], True)] + 2 * width
    apart = apart[first]
    begins = begins - _matching(words, begins - 1, apart, width, -1)
    ends = ends + _matching(words, ends, apart, width, 1)
    return np.stack([begins, ends + apart, apart], axis=1)


def find_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All runs (start, end, period) of texts laid end to end, by start and then period.

    ``words`` are word numbers from 0; ``lengths`` are the texts' numbers of words.
    """
    # Each text is followed by a number that occurs nowhere else, so no run leaves it.
    top = int(words.max(initial=-1)) + 1
    words = np.insert(words.astype(np.int64), np.cumsum(lengths), np.arange(top, top + len(lengths)))
    places = np.arange(len(words)) - np.repeat(np.arange(len(lengths)), lengths + 1)
    lengths = lengths + 1
    found = [np.empty((0, 3), np.int64)]
    for period in range(1, min(DIRECT, len(words))):
        begins, ends = _direct_runs(words, period)
        long = ends - begins >= LEAST_EXPONENT * period
        found.append(np.stack([begins[long], ends[long], np.full(long.sum(), period)], axis=1))
    known = np.concatenate(found)
    result = [np.stack([places[known[:, 0]], places[known[:, 1] - 1] + 1, known[:, 2]], axis=1)]
    names, width = words, 1
    while True:
        # Texts too short for this and all larger periods go.
        stays = lengths > LEAST_EXPONENT * max(width, DIRECT)
        if not stays.any():
            break
        if not stays.all():
            keep = np.repeat(stays, lengths)
            moved = np.cumsum(keep) - 1
            known = known[keep[known[:, 0]]]
            known[:, :2] = np.stack([moved[known[:, 0]], moved[known[:, 1] - 1] + 1], axis=1)
            words, places, lengths = words[keep], places[keep], lengths[stays]
            names = names[keep[:len(names)]]
            names = names[:len(words) - width + 1]
        longer = _joined_windows(names, width)
        if width >= DIRECT:
            inside = known[(known[:, 2] * LEAST_EXPONENT <= width) & (known[:, 1] - known[:, 0] >= width)]
            depth = np.bincount(inside[:, 0], minlength=len(names) + 1)
            depth -= np.bincount(inside[:, 1] - width + 1, minlength=len(names) + 1)
            runs = _proposed_runs(words, longer, _selected(names, width, np.cumsum(depth[:-1]) > 0), width)
            runs = runs[runs[:, 1] - runs[:, 0] >= LEAST_EXPONENT * runs[:, 2]]
            known = np.concatenate([known, runs])
            result.append(np.stack([places[runs[:, 0]], places[runs[:, 1] - 1] + 1, runs[:, 2]], axis=1))
        names, width = longer, 2 * width
    runs = np.concatenate(result)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch under several periods is a run of the smallest.
    smallest = np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[:len(runs)]
    runs = runs[smallest & (runs[:, 1] - runs[:, 0] >= SHORTEST)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(column: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Runs of each text, and its words without those that a run repeats."""
    data, bounds = ta.flat_bytes(column)
    starts, ends, hashes = ta.blank_separated_words(data)
    first = np.searchsorted(starts, bounds)
    runs = find_runs(pd.factorize(hashes)[0], np.diff(first))
    owner = np.searchsorted(first, runs[:, 0], "right") - 1
    spans = pa.StructArray.from_arrays(
        [pa.array(runs[:, 0] - first[owner]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])],
        ["start", "length", "period"])
    offsets = np.searchsorted(owner, np.arange(len(column) + 1)).astype(np.int32)

    repeated = np.bincount(runs[:, 0] + runs[:, 2], minlength=len(starts) + 1) - np.bincount(
        runs[:, 1], minlength=len(starts) + 1)
    kept = np.cumsum(repeated)[:len(starts)] == 0
    # Kept words with the blank after each, which becomes a space.
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts[kept]] = 1
    edges[ends[kept] + 1] -= 1
    data = np.where(ta.byte_tables()[0][data], np.uint8(0x20), data)
    inside = np.cumsum(edges[:-1], dtype=np.int8) > 0
    lengths = np.add.reduceat(inside, bounds[:-1], dtype=np.int64) if len(column) else np.empty(0, np.int64)
    # The space after a text's last word goes.
    last = np.flatnonzero(lengths)
    words_before = np.append(0, np.cumsum(kept))[first]
    inside[ends[np.flatnonzero(kept)[words_before[last + 1] - 1]]] = False
    lengths[last] -= 1
    texts = pa.LargeStringArray.from_buffers(
        len(column), pa.py_buffer(np.append(0, np.cumsum(lengths)).astype(np.int64)), pa.py_buffer(data[inside]))
    return pa.ListArray.from_arrays(pa.array(offsets), spans), texts.cast(pa.string())


def collapse_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its ``runs`` (``start`` in words from 0, ``length`` and ``period``), by start and then period,
    and ``collapsed``: the words that no run contains after its first period, joined by single spaces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in ta.chunks(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), *_collapse(part)], ["id", "runs", "collapsed"])
                at += len(part)

    kind = documents.schema[id_col].dataType.simpleString()
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(
        run, f"id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    return found.withColumnRenamed("id", id_col)
