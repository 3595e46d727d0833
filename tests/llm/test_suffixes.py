import random

import numpy as np
import pandas as pd

from tessera.llm import suffixes
from tessera.llm.suffixes import remove_repeats, repeated_starts


def plain(rows, length):
    """The rule as stated, string by string."""
    first = {}
    data = {i: (t or "").encode() for i, t in rows}
    for i in sorted(data):
        for at in range(len(data[i]) - length + 1):
            first.setdefault(data[i][at:at + length], i)
    out = {}
    for i, d in data.items():
        gone = set()
        for at in range(len(d) - length + 1):
            if first[d[at:at + length]] < i:
                gone.update(range(at, at + length))
        out[i] = (bytes(b for at, b in enumerate(d) if at not in gone), sorted(gone))
    return out


def test_starts_equal_brute_force(monkeypatch):
    monkeypatch.setattr(suffixes, "BUCKET", 40)
    rng = np.random.default_rng(3)
    for letters in (1, 2, 4):
        for length in (20, 23, 50):
            data = rng.integers(97, 97 + letters, 700).astype(np.uint8)
            data[300:500] = data[:200]
            starts = np.arange(len(data) - length + 1)
            owner = starts // 100
            least = {}
            for s in starts:
                k = data[s:s + length].tobytes()
                least[k] = min(least.get(k, 99), owner[s])
            want = [owner[s] > least[data[s:s + length].tobytes()] for s in starts]
            assert repeated_starts(data, starts, owner, length).tolist() == want


def test_no_anchor_gathers_the_runs_of_all_holders():
    rng = np.random.default_rng(4)
    passage = "a passage that every one of these documents holds, between words of its own; it is long enough"
    own = lambda: "".join(map(chr, rng.integers(97, 123, 80)))
    docs = pd.DataFrame({"doc": range(300), "body": [own() + passage + own() for _ in range(300)]})
    listed = pd.concat(suffixes._list_anchors(50, 1)(iter([docs[:150], docs[150:]])))
    shared = pd.concat(suffixes._shared_anchors(20)(iter([listed]))).groupby("doc")
    docs["anchors"] = shared["anchor"].apply(np.array)
    docs["frequent"] = shared[["anchor", "frequent"]].apply(lambda g: g["anchor"][g["frequent"]].to_numpy())
    sent = pd.concat(suffixes._cut_runs(50)(iter([docs[:150], docs[150:]])))
    sent = sent[sent["run"].notna()]
    assert sent["doc"].nunique() == 300 and sent.groupby("anchor").size().max() <= 20


def test_removal_equals_brute_force(spark, monkeypatch):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdé ü") for _ in range(rng.randrange(1, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    common = [prose(12) for _ in range(6)] + ["ab" * 60, "x" * 300]
    rows = [(0, None), (1, ""), (2, "short"), (3, "x" * 50), (4, "x" * 49)]
    for i in range(5, 150):
        parts = [prose(rng.randrange(0, 40)) for _ in range(3)]
        for _ in range(rng.randrange(0, 4)):
            parts.insert(rng.randrange(4), rng.choice(common)[rng.randrange(5):])
        rows.append((i, "".join(parts)))
    rows += [(i + 150, rows[i][1]) for i in range(0, 60)]
    rng.shuffle(rows)
    for length, frequent in ((20, 1 << 16), (50, 1 << 16), (20, 3), (50, 3)):
        monkeypatch.setattr(suffixes, "FREQUENT", frequent)
        want = plain(rows, length)
        docs = spark.createDataFrame([(i, t, b"own") for i, t in rows], "doc_id long, text string, run binary")
        got = remove_repeats(docs.repartition(5), length).collect()
        assert len(got) == len(rows)
        for r in got:
            kept, gone = want[r.doc_id]
            assert bytes(r.kept) == kept
            assert [i for s in r.removed for i in range(s.lo, s.hi)] == gone
            assert all(a.hi < b.lo for a, b in zip(r.removed, r.removed[1:]))


def test_empty_table_and_null_key(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    rows = spark.createDataFrame([(None, "y" * 80), (1, "y" * 80), (2, "y" * 80)], "doc_id long, text string")
    assert {r.doc_id: len(r.kept) for r in remove_repeats(rows).collect()} == {None: 80, 1: 80, 2: 0}
