"""BPE vocabulary files: read once on the driver, shared with tasks as a broadcast of bounded size.

The files are those of the ``tokenizers`` library (JSON). They hold a few
hundred thousand short strings whatever the corpus is. Tasks parse the
broadcast text once per Python worker and keep the tables.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

from pyspark.sql import SparkSession

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ[TOKENIZER_DIR_VARIABLE], name)


def share_file(spark: SparkSession, path: str):
    """Broadcast a vocabulary file's text."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=1)
def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable bytes of Latin-1 stand for themselves; the others take the code
    points from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class BpeTables:
    """Merge ranks and ids of a byte-level BPE vocabulary file."""

    def __init__(self, text: str):
        parsed = json.loads(text)
        model = parsed["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(self.merges)}
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}


@lru_cache(maxsize=1)
def parsed_tables(text: str) -> BpeTables:
    return BpeTables(text)


def split_special(text: str, special: dict[str, int]) -> list[str]:
    """Pieces of ``text`` around and including special strings, which stand at the odd places."""
    import re

    return re.split("(" + "|".join(re.escape(s) for s in sorted(special, key=len, reverse=True)) + ")", text)
