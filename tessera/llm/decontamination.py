"""Benchmark items inside documents, found by SimHash over windows of each item's size.

A window as long as an item is compared by its 64-bit SimHash. An index over blocks of the items' fingerprints returns
every item within the radius: two fingerprints that differ in at most ``r`` bits differ in at most ``r // 8`` bits in one
of eight blocks. What the index returns is then checked by the exact similarity of weighted shingles.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import release_memory
from tessera.sources.tables import read_table

WORD = re.compile(r"\w+")
BLOCKS = 8
ITEMS_AT_ONCE = 50_000
STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, from the words' hashes."""
    n = max(0, len(words) - size + 1)
    h = np.zeros(n, np.uint64)
    for i in range(size):
        h = (h ^ words[i:i + n]) * STEP
        h ^= h >> np.uint64(31)
    return h


def _simhashes(shingles: np.ndarray, first: np.ndarray, n: int) -> np.ndarray:
    """Fingerprints of the windows of ``n`` shingles from each of ``first``."""
    votes = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.int32)
    total = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(votes, 0, dtype=np.int32)])
    return np.packbits(2 * (total[first + n] - total[first]) > n, axis=1, bitorder="little").view(np.uint64).ravel()


class HammingIndex:
    """All stored fingerprints within ``radius`` bits of a query."""

    def __init__(self, stored: np.ndarray, radius: int):
        self.stored, self.radius = stored, radius
        blocks = stored.view(np.uint8).reshape(-1, BLOCKS)
        self.by_value = [[np.flatnonzero(np.bitwise_count(blocks[:, b] ^ np.uint8(v)) <= radius // BLOCKS)
                          for v in range(256)] for b in range(BLOCKS)]

    def near(self, query: np.uint64) -> np.ndarray:
        values = np.array([query], np.uint64).view(np.uint8)
        found = np.unique(np.concatenate([self.by_value[b][v] for b, v in enumerate(values)]))
        return found[np.bitwise_count(self.stored[found] ^ query) <= self.radius]


class Items:
    """Benchmark items by their number of words, ready to be looked for."""

    def __init__(self, items: list[tuple[object, str]], shingle: int, similarity: float, radius: int):
        self.shingle, self.similarity = shingle, similarity
        self.known: dict[str, int] = {}
        by_size: dict[int, list[tuple[object, np.ndarray]]] = {}
        for key, text in items:
            words = WORD.findall(text.lower())
            if len(words) >= shingle:
                for w in words:
                    self.known[w] = xxhash.xxh64_intdigest(w.encode("utf-8", "replace")) or 1
                by_size.setdefault(len(words), []).append(
                    (key, shingle_hashes(np.array([self.known[w] for w in words], np.uint64), shingle)))
        self.all = np.unique(np.concatenate([s for own in by_size.values() for _, s in own])) if by_size else np.zeros(0, np.uint64)
        self.sizes = {}
        for size, own in by_size.items():
            n = size - shingle + 1
            prints = np.concatenate([_simhashes(s, np.zeros(1, np.int64), n) for _, s in own])
            self.sizes[size] = ([k for k, _ in own], [Counter(s.tolist()) for _, s in own], HammingIndex(prints, radius))

    def find(self, text: str) -> list[tuple[object, int, int, float]]:
        """``(item, first word, words, similarity)``: the best window of every item that the text holds."""
        names = WORD.findall(text.lower())
        words = np.array(list(map(self.known.get, names, [0] * len(names))), np.uint64)
        shingles = shingle_hashes(words, self.shingle)
        inside = np.flatnonzero(np.convolve(words != 0, np.ones(self.shingle, int), "valid") == self.shingle) \
            if len(shingles) else np.zeros(0, int)
        hit = np.zeros(len(shingles) + 1, np.int64)
        if len(inside):
            at = np.searchsorted(self.all, shingles[inside])
            hit[inside + 1] = self.all[np.minimum(at, len(self.all) - 1)] == shingles[inside]
        if not hit.any():
            return []
        hits = np.cumsum(hit)
        for i in np.flatnonzero(words == 0):  # words of no item also count in a window's fingerprint
            words[i] = xxhash.xxh64_intdigest(names[i].encode("utf-8", "replace")) or 1
        shingles = shingle_hashes(words, self.shingle)
        best: dict[object, tuple[float, int, int]] = {}
        for size, (keys, counts, index) in self.sizes.items():
            n = size - self.shingle + 1
            m = min(n, len(shingles))  # a text shorter than the item is one window
            # windows of m and n shingles with similarity s share (m + n)s / (1 + s) of them at least
            need = (m + n) * self.similarity / (1 + self.similarity) - 1e-9
            first = np.flatnonzero(hits[m:] - hits[:-m] >= need)
            if not len(first):
                continue
            lo = first[0]
            prints = _simhashes(shingles[lo:first[-1] + m], first - lo, m)
            for at, fingerprint in zip(first.tolist(), prints):
                near = index.near(fingerprint)
                own = Counter(shingles[at:at + m].tolist()) if len(near) else None
                for i in near:
                    common = (own & counts[i]).total()
                    alike = common / (m + n - common)
                    if alike >= self.similarity and (alike, -at) > best.get(keys[i], (0.0, 0, 0))[:2]:
                        best[keys[i]] = (alike, -at, m + self.shingle - 1)
        return [(k, -at, size, alike) for k, (alike, at, size) in best.items()]


def find_items(docs: DataFrame, items: DataFrame, shingle: int = 5, similarity: float = 0.8, radius: int = 23,
               key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(<key>, item, word_start, n_words, similarity)``: one row for each document and item that it holds.

    A document holds an item when one of its windows of as many words as the item has this similarity: common shingles
    over all shingles, repeats weighing as often as they occur. A document of fewer words is compared as a whole. Case and punctuation do not count. Null texts and items
    of fewer words than a shingle match nothing. Items that occur twice are reported under each of their keys. The
    items are looked for in blocks of about ``ITEMS_AT_ONCE``, so no machine holds more than that.
    """
    kept = items.select(F.col(item_key).alias("item"), F.col(item_text).alias("text")).filter("text is not null")
    blocks = kept.count() // ITEMS_AT_ONCE + 1
    kinds = docs.schema[key].dataType.simpleString(), items.schema[item_key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).filter("text is not null")
    found = None
    for block in range(blocks):
        part = kept.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        part = [(r["item"], r["text"]) for r in part.collect()]

        def run(batches: Iterator[pd.DataFrame], part: list = part) -> Iterator[pd.DataFrame]:
            wanted = Items(part, shingle, similarity, radius)
            for b in batches:
                yield pd.DataFrame([(k, *m) for k, t in zip(b["key"], b["text"]) for m in wanted.find(t)],
                                   columns=["key", "item", "word_start", "n_words", "similarity"])
            del wanted
            release_memory()

        more = rows.mapInPandas(run, f"key {kinds[0]}, item {kinds[1]}, word_start long, n_words long, similarity double")
        found = more if found is None else found.unionByName(more)
    return found.withColumnRenamed("key", key)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place and likeness of the passage."""
    found = find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.col("item").alias("item_id"), "word_start", "n_words", "similarity")
