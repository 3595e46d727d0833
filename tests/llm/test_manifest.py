import hashlib

import pytest
from pyspark.sql import functions as F

from tessera.llm import manifest
from tessera.llm.manifest import build_manifest, document_manifest, fold, row_digest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The top of a tree and, for each leaf, the siblings of every step."""
    paths, under, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(level) > 1:
        runs = [range(i, min(i + 8, len(level))) for i in range(0, len(level), 8)]
        for run in runs:
            for n in run:
                for i in under[n]:
                    paths[i].append(("".join(level[m] for m in run if m < n), "".join(level[m] for m in run if m > n)))
        under = [[i for n in run for i in under[n]] for run in runs]
        level = [digest(*(level[n] for n in run)) for run in runs]
    return level[0], paths


def by_hand(rows):
    """Sorted ``(lang, leaf, subroot, root, siblings)`` for rows ``(lang, doc_id, leaf)``."""
    langs = sorted({r[0] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    own = {g: sorted(((r[1] is not None, r[1] or 0, r[2]) for r in rows if r[0] == g)) for g in langs}
    trees = {g: tree([r[2] for r in own[g]]) for g in langs}
    root, last = tree([trees[g][0] for g in langs])
    return sorted((str(g), leaf, trees[g][0], root, path + last[k]) for k, g in enumerate(langs)
                  for (_, _, leaf), path in zip(own[g], trees[g][1]))


@pytest.mark.parametrize("levels", [1, 3])
def test_equals_trees_built_by_hand(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 8 ** levels)
    sizes = {"de": 1, "en": 700, None: 9, "é": 8, "": 65, "z": 75, "fr": 521} | {f"x{i}": 1 + i % 3 for i in range(70)}
    rows = [(g, i if i % 97 else None, digest(str(i // 2), g or "-")) for g, n in sizes.items() for i in range(n)]
    rows += [rows[5]] * 3
    table = spark.createDataFrame([(*r, 1, "y") for r in rows], "lang string, doc_id int, leaf string, tree int, path string")
    got = build_manifest(table.repartition(5))
    assert got.columns == ["lang", "doc_id", "leaf", "tree", "path", "subroot", "root", "siblings"]
    assert sorted((str(r.lang), r.leaf, r.subroot, r.root, [tuple(s) for s in r.siblings]) for r in got.collect()) == by_hand(rows)
    assert got.filter(fold("leaf", "siblings") != F.col("root")).count() == 0
    assert build_manifest(table.limit(0)).count() == 0


def test_digest_of_a_row(spark):
    row = spark.createDataFrame([(12, None, "é:")], "a int, b string, c string")
    assert row.select(row_digest("a", "b", "c")).first()[0] == digest("2:12", "-", "3:é:")


def test_altered_documents_are_found(spark, tmp_path):
    texts = ["Some Text", "no capitals", None, "É"]
    rows = [(i, texts[i % 4], "en", "s", 9) for i in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    import zlib
    for r in document_manifest(spark, str(tmp_path)).collect():
        assert r.verified == (not (zlib.crc32(str(r.doc_id).encode()) % 3 == 0 and r.doc_id % 4 == 0))
