"""Expected quality of texts from graded ratings, by cumulative-link regression.

All grades share one weighted sum of hashed text features. Ordered thresholds on that sum separate the grades, so the
model gives a probability for each grade, an expected grade, and the chance that a text reaches a grade.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import WordTable, bounded_sample, in_chunks, is_held_out
from tessera.sources.tables import read_table

BUCKETS = 1 << 17
LETTERS = ((re.compile(r"[^\W\d_a-zß-öø-ÿ]+"), "A"), (re.compile(r"[^\W\d_A]+"), "a"), (re.compile(r"\d+"), "9"))


def _buckets(tokens: list[str]) -> np.ndarray:
    """For each token the buckets of its lower case, its first letters, and its shape."""
    out = []
    for token in tokens:
        low, shape = token.lower(), token
        for pattern, sign in LETTERS:
            shape = pattern.sub(sign, shape)
        out.append([zlib.crc32(x.encode("utf-8", "replace"), i) for i, x in enumerate((low, low[:5], shape))])
    return np.array(out, np.int64).reshape(-1, 3) & BUCKETS - 1


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class GradeModel:
    """``cuts`` has one threshold less than there are grades; the grades are 0, 1, ..."""

    weights: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, texts: list[str], grades: np.ndarray, share: np.ndarray | None = None, rounds: int = 12,
            seed: int = 1) -> GradeModel:
        """``share`` is the share of its grade's rows that a row stands for; rows count by its inverse."""
        rng, top = np.random.default_rng(seed), int(max(grades, default=0))
        counts = np.bincount(grades, None if share is None else 1 / share, top + 1) if len(grades) else np.ones(1)
        below = np.clip(np.cumsum(counts)[:-1] / counts.sum(), 0.01, 0.99)
        cuts = np.maximum.accumulate(np.log(below / (1 - below)) + 1e-3 * np.arange(top))
        model = cls(np.zeros(BUCKETS, np.float32), cuts)
        rows = [np.unique(_buckets(t.split()), return_counts=True) + (max(1, len(t.split())) ** 0.5,) for t in texts]
        seen, seen_cuts = np.full(BUCKETS, 1e-3, np.float32), np.full(top, 1.0)
        weight = np.ones(len(texts)) if share is None else 1 / share / np.mean(1 / share)
        for _ in range(rounds if top else 0):
            for i in rng.permutation(len(rows)):
                ids, n, size = rows[i]
                z = float(model.weights[ids] @ n) / size
                # log P(grade) = log(s(cut above - z) - s(cut below - z))
                low = _sigmoid(model.cuts[grades[i] - 1] - z) if grades[i] else 0.0
                high = _sigmoid(model.cuts[grades[i]] - z) if grades[i] < top else 1.0
                p = max(high - low, 1e-6)
                up, down = high * (1 - high) / p * weight[i], low * (1 - low) / p * weight[i]
                step = (up - down) * n / size
                seen[ids] += step * step
                model.weights[ids] -= 0.1 * step / np.sqrt(seen[ids])
                for cut, g in ((grades[i], -up), (grades[i] - 1, down)):
                    if 0 <= cut < top and g:
                        seen_cuts[cut] += g * g
                        model.cuts[cut] -= 0.1 * g / np.sqrt(seen_cuts[cut])
                model.cuts = np.maximum.accumulate(model.cuts)
        return model

    def reach(self, texts: list[str], table: WordTable) -> np.ndarray:
        """For each text the probabilities of grade 1 or more, 2 or more, and so on."""
        z = np.zeros(len(texts))
        for lo, hi in in_chunks(texts):
            tokens = [t.split() for t in texts[lo:hi]]
            size = np.array([len(t) for t in tokens])
            some = np.flatnonzero(size)
            if len(some):
                sums = np.concatenate([[0], np.cumsum(table.look_up([w for t in tokens for w in t])[:, 0], dtype=float)])
                ends = np.cumsum(size[some])
                z[lo + some] = (sums[ends] - sums[ends - size[some]]) / np.sqrt(size[some])
        return _sigmoid(z[:, None] - self.cuts)

    def table(self) -> WordTable:
        return WordTable(lambda tokens: self.weights[_buckets(tokens)].sum(1, keepdims=True), 1)


def grade_texts(docs: DataFrame, model: GradeModel, text: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade`` and ``reach``, the array of chances of grade 1 or more, 2 or more, and so on.

    Columns of these names are replaced. Null and empty texts get the grades of a text without features.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = model.table()
        for b in batches:
            reach = model.reach([t if isinstance(t, str) else "" for t in b[text]], table)
            yield b.assign(expected_grade=reach.sum(1), reach=list(reach))

    kept = docs.drop("expected_grade", "reach")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInPandas(run, f"{fields}, expected_grade double, reach array<double>")


def document_grades(spark: SparkSession, data_dir: str, per_grade: int = 1500) -> DataFrame:
    """Expected grade of every document, and whether it is worth keeping.

    Ratings have three grades: 0 for poor text, 1 for good but toxic text, 2 for good text. The model is fitted on at most
    twice ``per_grade`` rows of each, held-out rows excluded.
    """
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2)
    rated = labels.filter(F.col("quality").isNotNull() & ~is_held_out("doc_id")).select("doc_id", grade.alias("grade"))
    chosen = bounded_sample(rated, "grade", per_grade).dropDuplicates(["doc_id"])
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").filter("text is not null")
            .orderBy("doc_id").toPandas())
    model = GradeModel.fit(rows["text"].tolist(), rows["grade"].to_numpy(), rows["share"].to_numpy())
    return grade_texts(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "expected_grade",
        F.get("reach", F.lit(0)).alias("p_good"), (F.get("reach", F.lit(0)) >= 0.5).alias("kept"))
