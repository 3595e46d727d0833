"""SimHash near-duplicates: fingerprints of whole texts, linked when few bits differ, by anchor-point covering.

Two 64-bit fingerprints that differ in at most ``t`` bits differ in at most ``t // m`` bits in one of ``m`` blocks.
Within a block, the anchors are the words of a covering code: a Hamming(15, 11) code on the low 15 bits, every value
on the rest. Each block value has an anchor at distance 1 or less, its home. A fingerprint goes to its home and, as a
visitor, to every anchor within 1 plus the block's own threshold, so a close pair always meets at the home of either.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import release_memory
from tessera.operators.iterative import connected_components, materialize
from tessera.sources.tables import read_table

CODE_BITS = 15
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text: bit i is set when it is set in over half of the shingles' XXH64 values.

    Words are runs of characters other than ASCII white space, in lower case for A to Z. A text of fewer words than
    a shingle is one shingle; a text without words, or null, has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    k = min(shingle_words, len(words))
    h = xxhash.xxh64_intdigest
    hashes = np.array([h(joined[a:b], 42) for a, b in zip(starts[: len(words) - k + 1].tolist(),
                                                          (ends[k - 1:] - 1).tolist())], np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at:at + (1 << 14)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(<key>, fp long)`` for every row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"key": b["key"], "fp": [fingerprint(t, shingle_words) for t in b["text"]]})
        release_memory()

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInPandas(run, f"key {kind}, fp long").withColumnRenamed("key", key))


def _flips(width: int, radius: int) -> list[list[int]]:
    """By syndrome: the bit masks of up to ``radius`` flips that lead from a block value to an anchor."""
    out: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for n in range(radius + 1):
        for bits in combinations(range(width), n):
            syndrome = 0
            for i in bits:
                syndrome ^= i + 1 if i < CODE_BITS else 0
            out[syndrome].append(sum(1 << i for i in bits))
    return out


def _at_anchors(fp: Column, max_bits: int) -> Column:
    """Array of ``(anchor, home)``: all places where a fingerprint has to be compared."""
    blocks = min(4, max(2, max_bits // 2 + 1))  # each wide enough for the code
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    places = []
    for i, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
        width = hi - lo
        value = F.shiftrightunsigned(fp, lo).bitwiseAND(F.lit((1 << width) - 1))
        syndrome = F.lit(0)
        for bit in range(4):
            covered = sum(1 << p for p in range(CODE_BITS) if (p + 1) >> bit & 1)
            parity = F.bit_count(value.bitwiseAND(F.lit(covered).cast("long"))).bitwiseAND(F.lit(1))
            syndrome = syndrome + parity * (1 << bit)
        flips = _flips(width, 1 + max_bits // blocks)
        table = F.array(*[F.array(*[F.lit(m).cast("long") for m in masks]) for masks in flips])
        homes = F.array(*[F.lit(s and 1 << (s - 1)).cast("long") for s in range(CODE_BITS + 1)])
        at = (syndrome + 1).cast("int")
        places.append(_places(i, value, F.element_at(table, at), F.element_at(homes, at)))
    return F.concat(*places)


def _places(block: int, value: Column, flips: Column, home: Column) -> Column:
    """The block's number keeps anchors of different blocks apart."""
    return F.transform(flips, lambda m: F.struct(F.xxhash64(F.lit(block), value.bitwiseXOR(m)).alias("anchor"),
                                                 (m == home).alias("home")))


def merge_links(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the links ``a[i] - b[i]`` into ``label``, where each member points to the smallest of its set."""
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]


def _link_anchors(max_bits: int):
    """Compare homes with visitors, anchor by anchor, over rows sorted by anchor; yield links that span each set."""
    def compare(anchor: np.ndarray, fp: np.ndarray, rep: np.ndarray, home: np.ndarray) -> pd.DataFrame:
        label = np.arange(len(fp))
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        size = np.diff(np.append(first, len(anchor)))
        homes = np.flatnonzero(home)
        group = np.searchsorted(first, homes, "right") - 1
        todo = np.cumsum(size[group])
        at = 0
        while at < len(homes):
            # as many homes as give about PAIRS_AT_ONCE pairs; one home's group is never cut
            upto = max(at + 1, int(np.searchsorted(todo, (todo[at - 1] if at else 0) + PAIRS_AT_ONCE, "right")))
            n = size[group[at:upto]]
            a = np.repeat(homes[at:upto], n)
            b = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[group[at:upto]], n)
            near = np.bitwise_count(fp[a] ^ fp[b]) <= max_bits
            merge_links(label, a[near], b[near])
            at = upto
        linked = np.flatnonzero(rep[label] != rep)
        return pd.DataFrame({"src": rep[linked], "dst": rep[label[linked]]}).drop_duplicates()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def flush(rows: pd.DataFrame) -> pd.DataFrame:
            return compare(rows["anchor"].to_numpy(), rows["fp"].to_numpy().view(np.uint64),
                           rows["rep"].to_numpy(), rows["home"].to_numpy())

        for b in batches:
            if not len(b):
                continue
            anchors = b["anchor"].to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1], "left"))  # the last anchor may go on in the next batch
            if cut:
                yield flush(pd.concat([*held, b[:cut]]))
                held = []
            held.append(b[cut:])
        if held:
            yield flush(pd.concat(held))

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``(<key>, fp, component_id)``: each row's fingerprint and the smallest key reachable over links.

    ``key`` must be a unique long. Rows with one fingerprint are compared once, so copies cost nothing beyond their
    own row. Null and empty texts have fingerprint zero and link like any other. Other columns are not read. An empty
    table gives an empty result. ``max_bits`` may be 0 to 20.
    """
    rows = materialize(fingerprints(docs, shingle_words, key, text).withColumnRenamed(key, "doc"))
    distinct = rows.groupBy("fp").agg(F.min("doc").alias("rep"))
    placed = (distinct.select("fp", "rep", F.explode(_at_anchors(F.col("fp"), max_bits)).alias("p"))
              .select("p.anchor", "fp", "rep", "p.home"))
    links = materialize(placed.repartition("anchor").sortWithinPartitions("anchor")
                        .mapInPandas(_link_anchors(max_bits), "src long, dst long").distinct())
    joined = connected_components(links).select(F.col("vid").alias("rep"), "component")
    classes = distinct.join(joined, "rep", "left").select("fp", F.coalesce("component", "rep").alias("component_id"))
    return rows.join(classes, "fp").select(F.col("doc").alias(key), "fp", "component_id")


def document_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at most four differing bits."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
