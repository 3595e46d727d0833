"""Removal of byte strings that an earlier document also holds, by suffix sorting with a difference cover.

Suffixes that begin with the same ``length`` bytes stand next to each other in suffix order. Sending every suffix to be
sorted would multiply the text, so sorting is dealt out by anchors. The anchor of a ``length``-byte string is the least
hash among its 20-byte substrings; equal strings have equal anchors, and neighbouring strings mostly share theirs, so a
document falls into short runs with one anchor each. Only runs whose anchor occurs in several documents travel, and of
equal runs only one for each batch. Each task then sorts the suffixes of its runs, one bucket at a time.

The runs of an anchor that very many documents hold would not fit one task, as they differ at the edges of the common
passage. They are taken apart: each of their strings becomes a run of its own, with its own content as the anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import in_chunks, release_memory
from tessera.sources.tables import read_table

ANCHOR = 20
BLOCK = 1 << 20
#: Text that is sorted at a time. Sorting takes about fifty times as much memory.
SORTED_BYTES = 1 << 21
BUCKET = 1 << 20
#: An anchor listed more often than this has its runs taken apart; fewer runs stay within about ``SORTED_BYTES``.
FREQUENT = 1 << 15
#: Any two residues of the period can both be moved into the cover by one shift below the period.
PERIOD, COVER = 7, (0, 1, 3)
SHIFT = [[next(d for d in range(PERIOD) if (r + d) % PERIOD in COVER and (s + d) % PERIOD in COVER)
          for s in range(PERIOD)] for r in range(PERIOD)]
ODD = np.uint64(0x9E3779B97F4A7C15)


def _eights(data: np.ndarray) -> np.ndarray:
    """At each position the next eight bytes as a number that sorts like them; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(7, np.uint8)])
    return np.lib.stride_tricks.sliding_window_view(padded, 8).copy().view(">u8").ravel().astype(np.uint64)


def _anchors(data: np.ndarray, length: int) -> np.ndarray:
    """For each ``length``-byte string of ``data`` the least hash of a 20-byte substring."""
    e = _eights(data)
    n = len(data) - ANCHOR + 1
    h = e[:n] * ODD
    h ^= h >> np.uint64(29)
    h += e[8:n + 8]
    h *= ODD
    h ^= h >> np.uint64(32)
    h += e[12:n + 12]
    h *= ODD
    h ^= h >> np.uint64(31)
    width, have = length - ANCHOR + 1, 1
    while have < width:
        step = min(have, width - have)
        h = np.minimum(h[:-step], h[step:])
        have += step
    return h


def anchored_runs(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one anchor: ``(text number, start, number of strings, anchor)``."""
    found, at = [], 0
    while at < len(texts):
        upto, size = at, 0
        while upto < len(texts) and (size < BLOCK or upto == at):
            size += len(texts[upto])
            upto += 1
        sizes = np.array([len(t) for t in texts[at:upto]])
        data = np.frombuffer(b"".join(texts[at:upto]), np.uint8)
        if len(data) >= length:
            anchor = _anchors(data, length)
            first = np.cumsum(sizes) - sizes
            cut = np.ones(len(anchor), bool)
            np.not_equal(anchor[1:], anchor[:-1], out=cut[1:])
            cut[first[first < len(anchor)]] = True
            ends = first + sizes - length + 1  # strings that begin from here on would leave their text
            cut[ends[(ends >= 0) & (ends < len(anchor))]] = True
            runs = np.flatnonzero(cut)
            text = np.searchsorted(first, runs, "right") - 1
            start = runs - first[text]
            n = np.diff(np.append(runs, len(anchor)))
            whole = start + length <= sizes[text]
            found.append((text[whole] + at, start[whole], n[whole], anchor[runs[whole]]))
        at = upto
    if not found:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64))
    return tuple(np.concatenate(x) for x in zip(*found))


def _groups(keys: np.ndarray) -> np.ndarray:
    """Where groups begin in sorted keys."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)


def cover_ranks(data: np.ndarray, eights: np.ndarray, depth: int) -> np.ndarray:
    """Ranks, to ``depth`` bytes at least, of the suffixes whose position lies in the cover; 0 elsewhere and beyond.

    Positions that differ by the period are both in the cover, so ranks over twice the depth come from pairs of ranks.
    """
    at = np.arange(len(data))
    at = at[np.isin(at % PERIOD, COVER)]
    rank = np.zeros(len(data) + 2 * depth + 2 * PERIOD, np.int64)
    key, have = eights[at] >> np.uint64(8), PERIOD
    while True:
        order = np.argsort(key, kind="stable")
        new = np.zeros(len(key), np.int64)
        new[_groups(key[order])] = 1
        rank[at[order]] = np.cumsum(new)
        if have >= depth:
            return rank
        key = rank[at] * (len(at) + 2) + rank[at + have]
        have *= 2


def repeated_starts(data: np.ndarray, starts: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each start also begin at a start with a smaller owner.

    The starts are sorted as suffixes, one bucket of first bytes at a time. Within a bucket, suffixes that agree in
    their first bytes are put in order by comparing cover ranks: for each pair of residues there is a shift below the
    period that takes both into the cover.
    """
    out = np.zeros(len(starts), bool)
    if not len(starts):
        return out
    eights = _eights(np.concatenate([data, np.zeros(length, np.uint8)]))
    rank = cover_ranks(data, eights, length)
    top = np.int64(rank.max() + 1)
    head = eights[starts] >> np.uint64(8)
    by_head = np.argsort(head, kind="stable")
    first = np.append(_groups(head[by_head]), len(starts))
    lo = 0
    while lo < len(first) - 1:
        hi = max(lo + 1, int(np.searchsorted(first, first[lo] + BUCKET, "right")) - 1)
        bucket = by_head[first[lo]:first[hi]]
        at = starts[bucket]
        tie = np.repeat(np.arange(hi - lo), np.diff(first[lo:hi + 1]))
        ahead = np.zeros(len(at), np.int64)
        members = [np.flatnonzero(at % PERIOD == r) for r in range(PERIOD)]
        for r in range(PERIOD):
            for s in range(PERIOD):
                if len(members[r]) and len(members[s]):
                    mine, theirs = members[r], members[s]
                    shift = SHIFT[r][s]
                    sorted_ = np.sort(tie[theirs] * top + rank[at[theirs] + shift])
                    ahead[mine] += np.searchsorted(sorted_, tie[mine] * top + rank[at[mine] + shift])
        order = np.argsort(ahead, kind="stable")
        bucket, at = bucket[order], at[order]
        same = np.ones(len(at) - 1, bool)
        for d in [*range(0, length - 8, 8), length - 8]:
            same &= eights[at[1:] + d] == eights[at[:-1] + d]
        group = np.flatnonzero(np.concatenate([[True], ~same]))
        least = np.minimum.reduceat(owner[bucket], group)
        out[bucket] = owner[bucket] > np.repeat(least, np.diff(np.append(group, len(at))))
        lo = hi
    return out


def _encode(texts: pd.Series) -> list[bytes]:
    return [t.encode("utf-8", "replace") if isinstance(t, str) else b"" for t in texts]


def _list_anchors(length: int, buckets: int):
    """For each batch: its anchors with one document each, packed by bucket, and those it finds shared by itself."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            text, _, _, anchor = anchored_runs(_encode(b["body"]), length)
            doc = b["doc"].to_numpy()[text]
            order = np.lexsort((doc, anchor))
            anchor, doc = anchor[order], doc[order]
            new = np.ones(len(anchor), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
            anchor, doc = anchor[new], doc[new]
            first = _groups(anchor)
            several = np.repeat(np.diff(np.append(first, len(anchor))) > 1, np.diff(np.append(first, len(anchor))))
            rows = []
            for known, a, d in ((False, anchor[first], doc[first]), (True, anchor[several], doc[several])):
                bucket = (a >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
                cuts = np.append(_groups(bucket), len(a))
                rows += [(int(bucket[i]), known, a[i:j].tobytes(), d[i:j].tobytes()) for i, j in zip(cuts, cuts[1:])]
            yield pd.DataFrame(rows, columns=["bucket", "known", "anchors", "docs"])

    return run


def _shared_anchors(most: int):
    """``(doc, anchor, frequent)`` for anchors that several batches list, and those known to be shared.

    Rows come by bucket, so all that list an anchor are seen together. ``frequent`` tells whether they are over ``most``.
    """
    def resolve(rows: pd.DataFrame) -> pd.DataFrame:
        known = rows["known"].to_numpy()
        read = lambda column, kind, which: np.frombuffer(b"".join(rows[column][which]), kind)
        anchor, doc = read("anchors", np.int64, ~known), read("docs", np.int64, ~known)
        order = np.argsort(anchor, kind="stable")
        first = np.append(_groups(anchor[order]), len(anchor))
        order = order[np.repeat(np.diff(first) > 1, np.diff(first))] if len(anchor) else order
        doc = np.concatenate([doc[order], read("docs", np.int64, known)])
        anchor = np.concatenate([anchor[order], read("anchors", np.int64, known)])
        _, which, times = np.unique(anchor, return_inverse=True, return_counts=True)
        return pd.DataFrame({"doc": doc, "anchor": anchor, "frequent": times[which] > most})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for b in batches:
            if len(b):
                last = b["bucket"].to_numpy() == b["bucket"].iloc[-1]
                if not last.all() or held and held[-1]["bucket"].iloc[-1] != b["bucket"].iloc[-1]:
                    yield resolve(pd.concat([*held, b[~last]], ignore_index=True))
                    held = []
                held.append(b[last])
        if held:
            yield resolve(pd.concat(held, ignore_index=True))

    return run


def _merged(doc: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> pd.DataFrame:
    """Stretches of one document that touch or overlap become one."""
    order = np.lexsort((lo, doc))
    doc, lo, hi = doc[order], lo[order], hi[order]
    if len(doc):
        part = np.cumsum(np.concatenate([[0], doc[1:] != doc[:-1]])) * np.int64(1 << 40)
        reach = np.maximum.accumulate(hi + part) - part
        new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (lo[1:] > reach[:-1])]))
        doc, lo, hi = doc[new], lo[new], np.maximum.reduceat(hi, new)
    return pd.DataFrame({"doc": doc, "lo": lo, "hi": hi})


def _first_holders(doc: np.ndarray, run: list[bytes]) -> np.ndarray:
    """Whether each row's document is the smallest of those with an equal run."""
    least: dict[bytes, int] = {}
    for d, r in zip(doc.tolist(), run):
        if least.setdefault(r, d) > d:
            least[r] = d
    return doc == np.fromiter(map(least.__getitem__, run), np.int64, len(run))


def _released(step):
    """The same step over batches, with freed memory returned at its end."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from step(batches)
        release_memory()

    return run


def _digests(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of the ``length`` bytes from each start, 128 bits together."""
    eights = _eights(data)
    one, two = np.full(len(starts), ODD), np.full(len(starts), np.uint64(0xD6E8FEB86659FD93))
    for d in [*range(0, length - 8, 8), length - 8]:
        own = eights[starts + d]
        one = (one ^ own) * ODD
        one ^= one >> np.uint64(32)
        two = (two + own) * np.uint64(0xC2B2AE3D27D4EB4F)
        two ^= two >> np.uint64(29)
    return one, two


def _take_apart(doc: np.ndarray, start: np.ndarray, runs: list[bytes], length: int) -> Iterator[pd.DataFrame]:
    """The strings of runs, one by one. Of equal ones the smallest document's goes on; others are repeats."""
    sizes = np.array([len(r) for r in runs])
    n = sizes - length + 1
    row = np.repeat(np.arange(len(runs)), n)
    inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    text = b"".join(runs)
    at = (np.cumsum(sizes) - sizes)[row] + inner
    one, two = _digests(np.frombuffer(text, np.uint8), at, length)
    doc, lo = doc[row], start[row] + inner
    order = np.lexsort((lo, doc, two, one))
    doc, lo, at, one, two = doc[order], lo[order], at[order], one[order], two[order]
    new = np.concatenate([[True], (one[1:] != one[:-1]) | (two[1:] != two[:-1])])
    first = np.flatnonzero(new)
    again = doc > doc[first][np.cumsum(new) - 1]
    done = _merged(doc[again], lo[again], lo[again] + length)
    yield done.assign(anchor=done["doc"], run=None)
    own = ~again
    yield pd.DataFrame({"doc": doc[own], "lo": lo[own], "hi": lo[own] + length, "anchor": one[own].view(np.int64),
                        "run": [text[i:i + length] for i in at[own].tolist()]})


def _cut_runs(length: int):
    """The runs with shared anchors. Of equal runs in a batch the smallest document's goes on; others are repeats."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            b = b[b["anchors"].notna()]
            texts = _encode(b["body"])
            text, start, n, anchor = anchored_runs(texts, length)
            if not len(text):
                continue
            shared = np.isin(anchor.view(np.int64), np.unique(np.concatenate(b["anchors"].to_numpy())))
            text, start, anchor = text[shared], start[shared], anchor[shared]
            end = start + n[shared] + length - 1
            runs = [texts[t][i:j] for t, i, j in zip(text.tolist(), start.tolist(), end.tolist())]
            doc = b["doc"].to_numpy()[text]
            own = _first_holders(doc, runs)
            frequent = own & np.isin(anchor.view(np.int64), np.concatenate(b["frequent"].to_numpy()))
            if frequent.any():
                apart = [runs[i] for i in np.flatnonzero(frequent)]
                for i, j in in_chunks(apart, BLOCK):
                    yield from _take_apart(doc[frequent][i:j], start[frequent][i:j], apart[i:j], length)
            done = _merged(doc[~own], start[~own], end[~own])
            yield done.assign(anchor=done["doc"], run=None)
            own &= ~frequent
            yield pd.DataFrame({"doc": doc[own], "lo": start[own], "hi": end[own], "anchor": anchor[own].view(np.int64),
                                "run": [runs[i] for i in np.flatnonzero(own)]})

    return run


def _sort_runs(length: int):
    """Repeated stretches ``(doc, lo, hi)`` from runs that come by anchor."""
    def resolve(rows: pd.DataFrame) -> pd.DataFrame:
        done = rows["run"].isna().to_numpy()
        doc, lo, hi = (rows[c].to_numpy() for c in ("doc", "lo", "hi"))
        out = [(doc[done], lo[done], hi[done])]
        doc, lo, hi, anchor = doc[~done], lo[~done], hi[~done], rows["anchor"].to_numpy()[~done]
        runs = rows["run"][~done].tolist()
        own = _first_holders(doc, runs)
        out.append((doc[~own], lo[~own], hi[~own]))
        # what is left are different runs; only those with a common anchor can hold equal strings
        first = np.append(_groups(anchor), len(anchor))
        left = np.flatnonzero(own & np.repeat(np.diff(first) > 1, np.diff(first))) if len(anchor) else np.zeros(0, int)
        if len(left):
            doc, lo = doc[left], lo[left]
            data = np.frombuffer(b"".join(runs[i] for i in left), np.uint8)
            sizes = hi[left] - lo
            base, n = np.cumsum(sizes) - sizes, sizes - length + 1
            row = np.repeat(np.arange(len(left)), n)
            inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            again = repeated_starts(data, base[row] + inner, doc[row], length)
            at = lo[row[again]] + inner[again]
            out.append((doc[row[again]], at, at + length))
        return _merged(*(np.concatenate(x) for x in zip(*out)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        size = 0
        for b in batches:
            while len(b):
                # sort once enough text has come, but never part an anchor's rows
                anchors = b["anchor"].to_numpy()
                if held and size >= SORTED_BYTES:
                    cut = int(np.searchsorted(anchors, held[-1]["anchor"].iloc[-1], "right"))
                    held.append(b[:cut])
                    b = b[cut:]
                    if len(b):
                        yield resolve(pd.concat(held, ignore_index=True))
                        held, size = [], 0
                    continue
                held.append(b)
                size += int((b["hi"] - b["lo"])[b["run"].notna()].sum())
                break
        if held:
            yield resolve(pd.concat(held, ignore_index=True))

    return run


def _drop_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        rows = []
        for doc, text, spans in zip(b["doc"], _encode(b["body"]), b["spans"]):
            kept, out, at = [], [], 0
            for lo, hi in sorted((s["lo"], s["hi"]) for s in spans) if spans is not None else ():
                if out and lo <= at:
                    out[-1][1] = at = max(at, hi)
                else:
                    kept.append(text[at:lo])
                    out.append([lo, hi])
                    at = hi
            rows.append((doc, len(text), [{"lo": lo, "hi": hi} for lo, hi in out], b"".join([*kept, text[at:]])))
        yield pd.DataFrame(rows, columns=["doc", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(<key>, n_bytes, removed array<struct<lo,hi>>, kept binary)``: texts without what earlier documents hold.

    A byte goes when it lies in a ``length``-byte string of the UTF-8 text that also begins in a document with a
    smaller key. Strings are judged on the input. ``removed`` lists the stretches in order; they neither touch nor
    overlap. ``key`` is a unique long; rows with a null key keep their text and take none from others. A null text is
    an empty one. Other columns are not read. ``length`` is 20 or more.
    """
    if length < ANCHOR:
        raise ValueError(f"length must be {ANCHOR} or more")
    every = docs.select(F.col(key).alias("doc"), F.col(text).alias("body"))
    # under a new name in every branch, so that all of them read the text from one shuffle
    rows = every.filter("doc is not null")
    # a copy of a whole text goes as a whole, so only the first of its kind takes part in the search
    digests = rows.select("doc", F.sha2("body", 256).alias("digest"))
    copies = (digests.join(digests.groupBy("digest").agg(F.min("doc").alias("first")), "digest").filter("first < doc")
              .select("doc").distinct().withColumn("copy", F.lit(True)))
    rows = rows.join(copies, "doc", "left")
    firsts = rows.filter("copy is null")
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = firsts.select("doc", "body").mapInPandas(
        _released(_list_anchors(length, buckets)), "bucket long, known boolean, anchors binary, docs binary")
    shared = (listed.repartition("bucket").sortWithinPartitions("bucket")
              .mapInPandas(_released(_shared_anchors(FREQUENT)), "doc long, anchor long, frequent boolean")
              .groupBy("doc").agg(F.collect_list("anchor").alias("anchors"),
                                  F.collect_list(F.when(F.col("frequent"), F.col("anchor"))).alias("frequent")))
    runs = firsts.join(shared, "doc", "left").select("doc", "body", "anchors", "frequent").mapInPandas(
        _released(_cut_runs(length)), "doc long, lo long, hi long, anchor long, run binary")
    spans = (runs.repartition("anchor").sortWithinPartitions("anchor")
             .mapInPandas(_released(_sort_runs(length)), "doc long, lo long, hi long")
             .groupBy("doc").agg(F.collect_list(F.struct("lo", "hi")).alias("spans")))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("lo"), F.octet_length("body").cast("long").alias("hi")))
    found = rows.join(spans, "doc", "left").select("doc", "body", F.when(
        F.col("copy") & (F.octet_length("body") >= length), whole).otherwise(F.col("spans")).alias("spans"))
    without = every.filter("doc is null").withColumn("spans", F.lit(None).cast(found.schema["spans"].dataType))
    return found.unionByName(without).mapInPandas(
        _released(_drop_spans), "doc long, n_bytes long, removed array<struct<lo:long,hi:long>>, kept binary"
    ).withColumnRenamed("doc", key)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when 50-byte strings of documents with smaller ids are removed from it."""
    found = remove_repeats(read_table(spark, data_dir, "documents"), length=50)
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["hi"] - s["lo"])
    return found.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
