"""Best-fit packing of tokenised documents into fixed-length training sequences.

The plan is made over a histogram of piece lengths, which has at most one entry per possible length, not over the
pieces. Pieces then take the planned slots of their length by rank, so no sequence is ever built in one place.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import release_memory
from tessera.operators.iterative import materialize
from tessera.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 500_000
RANKED_TOGETHER = 100_000
#: Anything outside Latin text in composed form: other scripts, marks, fractions, letters with context-bound case,
#: and separators that only Python takes for white space.
UNUSUAL = re.compile("[\x1c-\x1f\xb2\xb3\xb9\xbc-\xbe\u0130\u0250-\u200f\u2028-\U0010ffff]")
LETTER = "a-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f"
#: The vocabulary's own split pattern, for such text in lower case.
GROUPS = re.compile(rf"[{LETTER}]+|'(?:[stmd]|re|ve|ll)|[0-9]|[^\s0-9{LETTER}]+")
SPECIAL = "<|"
#: A comma or full stop beside another sign, with which it may form one group.
SIGNS = re.compile(rf"[.,][^\s0-9{LETTER}]|[^\s0-9{LETTER}][.,]")
BETWEEN_WORDS = re.compile(r"[^\S\x1c-\x1f]+")
PIECES = "start long, length long, ids binary"


class WordTokenizer:
    """Token ids of whole texts under a byte-level vocabulary in lower case that never joins text across white space.

    Each distinct word of Latin text is split by the vocabulary's pattern, encoded once and kept, in a table that is
    emptied when it is full. Any other word passes through the complete tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_file(path)
        self.model = self.whole.model
        # byte-level vocabularies write a byte as a printable character: the printable Latin-1 ones as they are
        kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in kept]
        self.letters = {b: chr(b) for b in kept} | {b: chr(256 + i) for i, b in enumerate(rest)}
        self.known: dict[str, bytes] = {}

    def _usual(self, text: str) -> bytes:
        known = self.known
        text = text.lower()
        if not SIGNS.search(text):  # then they can be set apart, which leaves far fewer distinct words
            text = text.replace(",", " ,").replace(".", " .")
        words = text.split()
        out = list(map(known.get, words))
        if None in out:
            for i, ids in enumerate(out):
                if ids is None:
                    if (word := words[i]) not in known:
                        shown = word.encode().decode("latin-1").translate(self.letters) if not word.isascii() else word
                        known[word] = array("I", [t.id for group in self._groups(word, shown)
                                                  for t in self.model.tokenize(group)]).tobytes()
                    out[i] = known[word]
            if len(known) > CACHED_WORDS:
                known.clear()
        return b"".join(out)

    def _groups(self, word: str, shown: str) -> list[str]:
        """The word's groups as the vocabulary writes them."""
        if word.isalpha():
            return [shown]
        return [g.encode().decode("latin-1").translate(self.letters) for g in GROUPS.findall(word)]

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids."""
        usual = lambda t: SPECIAL not in t and not UNUSUAL.search(t)
        if usual(text):
            return self._usual(text)
        return b"".join(self._usual(w) if usual(w) else
                        np.array(self.whole.encode(w, add_special_tokens=False).ids, "<u4").tobytes()
                        for w in BETWEEN_WORDS.split(text))


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One for each Python worker, which keeps the vocabulary from task to task."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``(<key>, piece int, start long, length long, ids binary)``: every document's tokens, cut at ``capacity``.

    ``tokenizer`` is the path of a vocabulary file that all machines can open. A document is its tokens and then
    ``end_id``; a null text is an empty one. Only documents longer than ``capacity`` have more than one piece.
    ``ids`` holds little-endian unsigned 32-bit numbers. Repeated rows are packed like any others.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = word_tokenizer(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        step = 4 * capacity
        for b in batches:
            rows = []
            for k, t in zip(b["key"], b["text"]):
                ids = tokens.encode(t or "") + end
                rows += [(k, i, at // 4, len(ids[at:at + step]) // 4, ids[at:at + step])
                         for i, at in enumerate(range(0, len(ids), step))]
            yield pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids"])
        tokens.known.clear()
        release_memory()

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInPandas(run, f"key {kind}, piece int, {PIECES}").withColumnRenamed("key", key))


def best_fit_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Slots for ``counts[length]`` pieces of each length: best fit, longest first, over whole groups of sequences.

    Rows are ``(length, first rank, first sequence, pieces side by side in a sequence, offset)``. Sequences are filled
    without gaps, so all that matters of an open one is its free room; sequences with equal room are kept as ranges.
    """
    slots, made = [], 0
    rooms: list[int] = []  # free rooms for which there are open sequences, in order
    open_: dict[int, list[tuple[int, int]]] = {}

    def put(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in open_:
                insort(rooms, room)
                open_[room] = []
            open_[room].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, n = open_[room].pop()
                if not open_[room]:
                    del open_[room], rooms[at]
            else:
                room, first, n = capacity, made, -(-left // (capacity // length))
                made += n
            side = room // length
            full, some = min(n, left // side), 0
            if full:
                slots.append((length, rank, first, side, capacity - room))
                put(room - side * length, first, full)
            if full < n and (some := min(left - full * side, side - 1)):
                slots.append((length, rank + full * side, first + full, some, capacity - room))
                put(room - some * length, first + full, 1)
            put(room, first + full + bool(some), n - full - bool(some))
            rank, left = rank + full * side + some, left - full * side - some
    return np.array(slots, np.int64).reshape(-1, 5)


def assign_sequences(pieces: DataFrame, capacity: int = 2048, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece of ``length`` 1 to ``capacity`` goes.

    ``order`` names columns that identify a piece. Pieces of one length are ranked in buckets of bounded size, whose
    starts come from the buckets' counts, so a length that most pieces share is still ranked in parallel.
    """
    total = pieces.count()
    bucket = F.pmod(F.xxhash64(*order), F.lit(total // RANKED_TOGETHER * 8 + 1))
    rows = pieces.withColumn("_bucket", bucket)
    sizes = rows.groupBy("length", "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = best_fit_plan(counts, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = (plan[:, 0] << 44) + plan[:, 1]
        for b in batches:
            length, rank = b["length"].to_numpy(), b["_rank"].to_numpy()
            _, first_rank, first, side, offset = plan[np.searchsorted(keys, (length << 44) + rank, "right") - 1].T
            ahead = rank - first_rank
            yield b.drop(columns="_rank").assign(sequence_id=first + ahead // side, offset=offset + ahead % side * length)
        release_memory()

    ranked = (rows.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_bucket").orderBy(*order)) - 1)
              .join(starts, ["length", "_bucket"])
              .select(*pieces.columns, (F.col("_rank") + F.col("_before")).alias("_rank")))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInPandas(run, f"{fields}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of at most 2048 tokens: one row per piece, with its place and its ids' CRC-32."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = materialize(token_pieces(read_table(spark, data_dir, "documents"), path)
                         .withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return assign_sequences(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
