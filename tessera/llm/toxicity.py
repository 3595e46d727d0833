"""Toxicity scores from a convolutional text classifier, trained in NumPy, with thresholds by language.

A word's vector is the sum of learned vectors for the hashed word and its first letters. Filters of several widths run
over the words, each filter keeps its strongest response in the text, and a logistic layer weighs the responses.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tessera.llm.language import BUCKETS as SEQUENCES
from tessera.llm.language import SCRIPT_NAMES, LanguageModel, count_sequences
from tessera.llm.words import WORD, WordTable, in_chunks, is_held_out, release_memory
from tessera.operators.iterative import materialize
from tessera.operators.relational import likely_partners
from tessera.sources.tables import read_table

BUCKETS = 1 << 17
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
PREFIXES = (3, 4, 5)
BLOCK = 2048
#: Column of each filter's weights for each word it covers.
PLACES = [(w, j) for w in WIDTHS for j in range(w)]
#: For each column of all filters' weights its filter, and how many words after the filter's first it looks.
OWNER = np.concatenate([np.arange(FILTERS) + WIDTHS.index(w) * FILTERS for w, _ in PLACES])
AHEAD = np.repeat([j for _, j in PLACES], FILTERS)


def _buckets(words: list[str]) -> np.ndarray:
    """For each word the buckets of the word itself and of its first letters."""
    out, crc32 = [], zlib.crc32
    for word in words:
        word = word.lower()
        data = word.encode("utf-8", "replace")
        out.append(crc32(data))
        if len(data) == len(word):  # a byte for each letter
            out += [crc32(data[:n], n) for n in PREFIXES]
        else:
            out += [crc32(word[:n].encode("utf-8", "replace"), n) for n in PREFIXES]
    return np.array(out, np.int64).reshape(-1, 1 + len(PREFIXES)) & BUCKETS - 1


def _responses(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Filter responses at each word; ``x`` ends with as many zero rows as the widest filter looks ahead."""
    n = len(x) - max(WIDTHS) + 1
    out = np.zeros((n, len(WIDTHS) * FILTERS), np.float32)
    for lo in range(0, n, BLOCK):  # small enough for the processor's cache
        rows = out[lo:lo + BLOCK]
        y = x[lo:lo + BLOCK + max(WIDTHS) - 1] @ weights
        for k, (w, j) in enumerate(PLACES):
            i = WIDTHS.index(w)
            rows[:, i * FILTERS:(i + 1) * FILTERS] += y[j:j + len(rows), k * FILTERS:(k + 1) * FILTERS]
    return out


@dataclass
class ToxicityModel:
    vectors: np.ndarray
    weights: np.ndarray
    out: np.ndarray
    bias: float
    languages: LanguageModel
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(0))
    #: Sums of squared steps, by which later steps shrink.
    seen: list[np.ndarray] = field(default_factory=list)
    #: Share of toxic texts, which is the score of a text without words.
    share: float = 0.0

    @classmethod
    def fit(cls, texts: list[str], labels: np.ndarray, share: np.ndarray, languages: LanguageModel, rounds: int = 2,
            seed: int = 1) -> ToxicityModel:
        """``share`` is the share of its label's rows that a row stands for; thresholds undo the sampling with it.

        A fifth of the rows is left out of training and sets the thresholds. A bucket's vector starts with the log
        odds of a label given that a text has it, so that filters respond to telling words from the first round on.
        """
        labels = np.asarray(labels, np.float32)
        rng = np.random.default_rng(seed)
        calibrate = rng.random(len(texts)) < 0.2
        rows = np.flatnonzero(~calibrate)
        words = [_buckets(WORD.findall(texts[i])) for i in rows]
        has = np.zeros((2, BUCKETS))
        for ids, label in zip(words, labels[rows] > 0):
            has[int(label), np.unique(ids)] += 1
        good = int((labels[rows] > 0).sum())
        model = cls.begin(has, np.array([len(rows) - good, good]), languages, seed)
        for _ in range(rounds):
            model.descend((words[i], labels[rows[i]]) for i in rng.permutation(len(rows)))
        held = [texts[i] for i in np.flatnonzero(calibrate)]
        model.set_thresholds(*model.logits(held, model.table()), labels[calibrate], 1 / share[calibrate])
        return model

    @classmethod
    def begin(cls, has: np.ndarray, texts: np.ndarray, languages: LanguageModel, seed: int = 1) -> ToxicityModel:
        """A model before its first step. ``has`` counts the texts with each bucket for both labels, ``texts`` all of them."""
        rng = np.random.default_rng(seed)
        model = cls(rng.normal(0, 0.02, (BUCKETS, SIZE)).astype(np.float32),
                    rng.normal(0, 0.5, (SIZE, len(PLACES) * FILTERS)).astype(np.float32),
                    rng.normal(0, 0.5, len(WIDTHS) * FILTERS).astype(np.float32), 0.0, languages)
        model.share = float(texts[1] / max(1, texts.sum()))
        model.vectors[:, 0] = np.log((has[1] + 2) / (texts[1] + 4)) - np.log((has[0] + 2) / (texts[0] + 4))
        model.vectors[has.sum(0) == 0] = 0
        model.seen = [np.full(p.shape, 0.1, np.float32) for p in (model.vectors, model.weights, model.out)]
        return model

    def descend(self, rows: Iterable[tuple[np.ndarray, float]]) -> None:
        """A gradient step for each text, given as its words' buckets and its label."""
        pad = np.zeros((max(WIDTHS) - 1, SIZE), np.float32)
        for ids, label in rows:
            if not len(ids):
                continue
            x = np.concatenate([self.vectors[ids].sum(1), pad])
            r = _responses(x, self.weights)
            at = r.argmax(0)
            top = np.maximum(r[at, np.arange(r.shape[1])], 0)
            error = 1 / (1 + np.exp(-np.clip(top @ self.out + self.bias, -30, 30))) - label
            back = error * self.out * (top > 0)
            self.bias -= 0.02 * error
            self_out = error * top + 1e-4 * self.out
            places = at[OWNER] + AHEAD
            weights = x[places].T * back[OWNER]
            words, first, own = np.unique(places, return_index=True, return_inverse=True)
            moved = np.zeros((len(words), SIZE), np.float32)
            np.add.at(moved, own, self.weights.T * back[OWNER, None])
            for p, s, g in ((self.weights, self.seen[1], weights), (self.out, self.seen[2], self_out)):
                s += g * g
                p -= 0.05 * g / np.sqrt(s)
            order = np.argsort(first)
            order = order[(words[order] < len(ids)) & moved[order].any(1)]
            self._move(ids[words[order]], moved[order])

    def _move(self, buckets: np.ndarray, steps: np.ndarray) -> None:
        """Move the vectors of each word's buckets by its step. Words that share a bucket go one after the other."""
        times = np.unique(buckets, return_inverse=True, return_counts=True)
        shared = (times[2][times[1].reshape(buckets.shape)] > 1).any(1)
        for own, g in [(buckets[~shared], steps[~shared, None]), *zip(buckets[shared], steps[shared])]:
            self.seen[0][own] += g * g
            self.vectors[own] -= 0.1 * g / np.sqrt(self.seen[0][own])

    def parameters(self) -> np.ndarray:
        """All that steps change, as rows: one for each bucket, then those of the filters and of the logistic layer."""
        rest = np.concatenate([self.weights.ravel(), self.out, [self.bias], self.seen[1].ravel(), self.seen[2]])
        rest = np.pad(rest, (0, -len(rest) % (2 * SIZE))).reshape(-1, 2 * SIZE)
        return np.concatenate([np.hstack([self.vectors, self.seen[0]]), rest]).astype(np.float32)

    def set_parameters(self, rows: np.ndarray) -> None:
        self.vectors, self.seen[0] = rows[:BUCKETS, :SIZE].copy(), rows[:BUCKETS, SIZE:].copy()
        n, m = self.weights.size, self.out.size
        weights, self.out, bias, seen, self.seen[2], _ = np.split(rows[BUCKETS:].ravel(), np.cumsum([n, m, 1, n, m]))
        self.weights, self.seen[1], self.bias = weights.reshape(SIZE, -1), seen.reshape(SIZE, -1), float(bias[0])

    def set_thresholds(self, logit: np.ndarray, language: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> None:
        """For each language the threshold with the fewest errors, halfway between the texts on its two sides."""
        logit, language, labels, weight = (v[~np.isnan(logit)] for v in (logit, language, labels, weight))
        every = self._threshold(logit, labels, weight)
        self.thresholds = np.array([
            self._threshold(logit[own], labels[own], weight[own]) if (own := language == i).any()
            and 0 < labels[own].sum() < own.sum() else every for i in range(max(1, len(self.languages.languages)))])

    @staticmethod
    def _threshold(logit: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> float:
        if not 0 < labels.sum() < len(labels):
            return 0.0 if labels.any() else np.inf
        order = np.argsort(logit)
        z, good, w = logit[order], labels[order] > 0, weight[order]
        errors = np.cumsum(np.where(good, w, 0)) + np.where(~good, w, 0).sum() - np.cumsum(np.where(~good, w, 0))
        errors[:-1][z[1:] == z[:-1]] = np.inf
        best = np.flatnonzero(errors == errors.min())
        best = int(best[len(best) // 2])
        return float((z[best] + z[min(best + 1, len(z) - 1)]) / 2)

    def table(self) -> WordTable:
        """A word's vector, and its scores for each language."""
        return WordTable(lambda words: np.concatenate(
            [self.vectors[_buckets(words)].sum(1), self.languages.word_scores(words)], 1),
            SIZE + len(self.languages.languages))

    def logits(self, texts: list[str], table: WordTable) -> tuple[np.ndarray, np.ndarray]:
        """The logistic layer's sums, NaN for texts without words, and the number of each text's language."""
        logit, language = np.full(len(texts), np.nan), np.zeros(len(texts), np.int64)
        ahead = max(WIDTHS) - 1
        for lo, hi in in_chunks(texts):
            words = [WORD.findall(t) for t in texts[lo:hi]]
            size = np.array([len(w) for w in words])
            some = np.flatnonzero(size)
            if not len(some):
                continue
            rows = table.look_up([w for ws in words for w in ws])
            # zero rows after each text keep filters from reaching into the next
            first = np.cumsum(size[some] + ahead) - size[some] - ahead
            x = np.zeros(((size[some] + ahead).sum(), SIZE), np.float32)
            x[np.arange(len(rows)) + np.repeat(np.arange(len(some)) * ahead, size[some])] = rows[:, :SIZE]
            responses = _responses(np.concatenate([x, np.zeros((ahead, SIZE), np.float32)]), self.weights)
            # rows between texts see at most the next text's first words, so they must not count
            live = np.ones(len(x), bool)
            for k in range(ahead):
                live[first + size[some] + k] = False
            top = np.maximum(np.maximum.reduceat(responses[live], np.cumsum(size[some]) - size[some]), 0)
            logit[lo + some] = top @ self.out + self.bias
            if rows.shape[1] > SIZE:
                total = np.add.reduceat(rows[:, SIZE:], np.cumsum(size[some]) - size[some])
                language[lo + some] = total.argmax(1)
        return logit, language

    def scores(self, texts: list[str], table: WordTable) -> np.ndarray:
        """Between 0 and 1; one half lies at the threshold of the text's own language."""
        logit, language = self.logits(texts, table)
        score = 1 / (1 + np.exp(-np.clip(logit - self.thresholds[language], -30, 30)))
        return np.where(np.isnan(logit), self.share, score)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with a column ``toxicity`` between 0 and 1, which takes the place of one of that name.

    Whole texts count. A null text or one without a letter gets the score of an empty text.
    """
    @F.pandas_udf("double")
    def toxicity(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = model.table()
        for part in texts:
            yield pd.Series(model.scores([t if isinstance(t, str) else "" for t in part], table))
        table.clear()
        release_memory()

    # only texts go to Python; were it deterministic, a later filter could score them twice
    return docs.drop("toxicity").withColumn("toxicity", toxicity.asNondeterministic()(F.col(text)))


def _bucket_table() -> WordTable:
    """The buckets of each word; they are small enough to be exact as floats."""
    return WordTable(lambda words: _buckets(words).astype(np.float32), 1 + len(PREFIXES))


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``(lang, kind, at, n)``: texts with each bucket by label, and letter sequences and scripts by language."""
    table, has, spoken = _bucket_table(), np.zeros((2, BUCKETS)), {}
    for b in batches:
        for lo, hi in in_chunks(texts := b["text"].tolist()):
            words = {}
            for text, toxic, lang in zip(texts[lo:hi], b["toxic"][lo:hi], b["lang"][lo:hi]):
                found = WORD.findall(text)
                has[int(toxic > 0), np.unique(table.look_up(found).astype(np.int64))] += 1
                if isinstance(lang, str):
                    words.setdefault(lang, Counter()).update(found)
            for lang, times in words.items():
                new = count_sequences(list(times), np.array(list(times.values()), float))
                spoken[lang] = [a + b for a, b in zip(spoken[lang], new)] if lang in spoken else new
    table.clear()
    release_memory()
    for lang, kind, counts in [(None, i, h) for i, h in enumerate(has)] + [
            (lang, i, c) for lang, both in spoken.items() for i, c in enumerate(both)]:
        at = np.flatnonzero(counts)
        yield pd.DataFrame({"lang": lang, "kind": kind, "at": at, "n": counts[at]})


def learn_toxicity(docs: DataFrame, labels: DataFrame, rounds: int = 2, texts_each: int = 5000) -> ToxicityModel:
    """Fit on every text with a value in ``labels.toxic``, held-out rows excluded.

    In each round tasks of about ``texts_each`` texts go on from the same model, and their results are averaged. A fifth of
    the texts takes no part and sets the thresholds, from counts by rounded score. Languages are learned from the same
    texts. Without language labels all texts share one threshold; without texts that are marked toxic, none is found toxic.
    """
    marked = materialize(labels.filter(F.col("toxic").isNotNull() & ~is_held_out("doc_id")).groupBy("doc_id")
                         .agg(F.max("toxic").cast("int").alias("toxic")))
    number = marked.count()
    parts = number // texts_each + 1
    order = F.xxhash64("doc_id", F.lit("order"))
    texts = docs.filter(F.col("text").isNotNull() & ~is_held_out("doc_id")).select("doc_id", "text", "lang")
    rows = (likely_partners(texts, marked, "doc_id", number).repartition(parts, "doc_id")
            .join(marked.repartition(parts, "doc_id"), "doc_id").sortWithinPartitions(order, "text")
            .select("text", "lang", "toxic", (F.pmod(order, F.lit(5)) == 0).alias("aside")).persist(StorageLevel.DISK_ONLY))
    learned, aside = rows.filter("not aside"), rows.filter("aside")
    texts = dict(learned.groupBy(F.col("toxic") > 0).count().collect())
    counts = (learned.mapInPandas(_count, "lang string, kind int, at int, n double").groupBy("lang", "kind", "at")
              .agg(F.sum("n").alias("n")).toArrow().to_pandas())
    table = lambda own, sizes: [np.bincount(k["at"], k["n"], size) for i, size in enumerate(sizes)
                                for k in [own[own["kind"] == i]]]
    languages = LanguageModel.from_counts({lang: table(own, (SEQUENCES, len(SCRIPT_NAMES))) for lang, own in counts.groupby("lang")})
    model = ToxicityModel.begin(np.array(table(counts[counts["lang"].isna()], (BUCKETS, BUCKETS))),
                                np.array([texts.get(False, 0), texts.get(True, 0)]), languages)
    columns = [f"p{i}" for i in range(2 * SIZE)]

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets, before, some = _bucket_table(), model.parameters(), False
        for b in batches:
            some = some or len(b) > 0
            for lo, hi in in_chunks(texts := b["text"].tolist()):
                words = [WORD.findall(text) for text in texts[lo:hi]]
                ids = buckets.look_up([w for ws in words for w in ws]).astype(np.int64)
                model.descend(zip(np.split(ids, np.cumsum([len(ws) for ws in words])[:-1]), b["toxic"][lo:hi] > 0))
        buckets.clear()
        if some:
            after = model.parameters()
            moved = (after != before).any(1)
            moved[BUCKETS:] = True
            yield pd.DataFrame(after[moved], columns=columns).assign(at=np.flatnonzero(moved))
        release_memory()

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = model.table()
        for b in batches:
            logit, language = model.logits(b["text"].tolist(), words)
            yield pd.DataFrame({"logit": np.clip(logit, -30, 30).round(3), "language": language, "toxic": b["toxic"] > 0})
        words.clear()
        release_memory()

    for _ in range(rounds):
        new = (learned.select("text", "toxic").mapInPandas(train, ", ".join(f"{c} float" for c in columns) + ", at int")
               .groupBy("at").agg(*[F.avg(c).alias(c) for c in columns]).toArrow().to_pandas())
        parameters = model.parameters()
        parameters[new["at"]] = new[columns]
        model.set_parameters(parameters)
    found = (aside.select("text", "toxic").mapInPandas(score, "logit double, language int, toxic boolean")
             .groupBy("logit", "language", "toxic").count().toArrow().to_pandas())
    rows.unpersist()
    model.set_thresholds(*(found[c].to_numpy() for c in ("logit", "language")), found["toxic"].to_numpy(float),
                         found["count"].to_numpy(float))
    model.seen = []
    return model


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
