"""Numbers for words: a table that computes each distinct word's vector once, and samples of rows to learn from."""

from __future__ import annotations

import ctypes
import re
from collections.abc import Callable

import numpy as np
import pyarrow
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs of letters.
WORD = re.compile(r"[^\W\d_]+")
MOST_WORDS = 300_000


class _Places(dict):
    """The place of each word, in order of first use; ``new`` lists the words that a lookup added."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = at = len(self)
        self.new.append(word)
        return at


class WordTable:
    """Rows of a matrix by word. ``vectors`` turns a list of new words into their rows.

    The table is emptied before a lookup that finds it full, so it stays bounded on any vocabulary.
    """

    def __init__(self, vectors: Callable[[list[str]], np.ndarray], width: int):
        self.vectors, self.width = vectors, width
        self.clear()

    def clear(self) -> None:
        self.index = _Places()
        self.rows = np.zeros((1024, self.width), np.float32)

    def look_up(self, words: list[str]) -> np.ndarray:
        """The matrix of the words' rows, in order."""
        if len(self.index) > MOST_WORDS:
            self.clear()
        first = len(self.index)
        at = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        if new := self.index.new:
            size = len(self.index)
            if size > len(self.rows):
                self.rows = np.concatenate([self.rows[:first], np.zeros((size + size // 4 - first, self.width), np.float32)])
            self.rows[first:size] = self.vectors(new)
            self.index.new = []
        return self.rows[at]


def in_chunks(texts: list, most: int = 600_000):
    """Slices of a list of texts with about ``most`` characters each, at least one text.

    Words take many times the memory of their text, so a batch is never split into words as a whole.
    """
    at = 0
    while at < len(texts):
        upto, size = at, 0
        while upto < len(texts) and (size < most or upto == at):
            size += len(texts[upto])
            upto += 1
        yield at, upto
        at = upto


def release_memory() -> None:
    """Return freed memory to the system. Python workers stay alive between tasks, and would otherwise hold on to it
    while tasks of other stages run beside them."""
    pyarrow.default_memory_pool().release_unused()
    if hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def is_held_out(key: str, folds: int = 5) -> Column:
    """Whether a row is kept from learning: CRC-32 of its key as text, modulo ``folds``, is zero."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == 0


def bounded_sample(rows: DataFrame, group: str, per_group: int, key: str = "doc_id") -> DataFrame:
    """About ``per_group`` rows, and never over twice as many, for each value of ``group``; which ones depends on
    ``key`` alone. ``share`` is the share of the value's rows that could enter."""
    sizes = {r[0]: r[1] for r in rows.groupBy(group).count().collect()}
    share = F.lit(0.0)
    for value, n in sizes.items():
        share = F.when(F.col(group) == value, F.lit(min(1.0, per_group / n))).otherwise(share)
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return rows.withColumn("share", share).filter(draw < F.col("share")).limit(2 * per_group * max(1, len(sizes)))
