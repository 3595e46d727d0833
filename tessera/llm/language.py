"""Language of texts and of the stretches within them.

Each word gets a score for every language from its letters: sums of log probabilities of its character sequences. The
script narrows the candidates to the languages that are written in it. The most likely path through the words, with a
penalty for each switch, then labels stretches of mixed text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import WORD, WordTable, bounded_sample, in_chunks, is_held_out
from tessera.sources.tables import read_table

UNKNOWN = "und"
BUCKETS = 1 << 16
SWITCH = 14.0
#: First code points of ranges of scripts, with the script that begins there.
SCRIPTS = {0x0: "Latin", 0x370: "Greek", 0x400: "Cyrillic", 0x530: "Armenian", 0x590: "Hebrew", 0x600: "Arabic",
           0x900: "Devanagari", 0x980: "other Indic", 0xE00: "Thai", 0xE80: "other", 0x10A0: "Georgian",
           0x1100: "Hangul", 0x1200: "other", 0x1E00: "Latin", 0x1F00: "Greek", 0x2000: "other", 0x3040: "Kana",
           0x3100: "other", 0x3130: "Hangul", 0x3190: "other", 0x3400: "Han", 0xA000: "other", 0xAC00: "Hangul",
           0xD7B0: "other", 0xF900: "Han", 0xFB00: "other", 0x20000: "Han", 0x32000: "other"}
SCRIPT_NAMES = sorted(set(SCRIPTS.values()))
RANGES = np.array(list(SCRIPTS))
RANGE_SCRIPT = np.array([SCRIPT_NAMES.index(s) for s in SCRIPTS.values()])


def _sequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all one- to three-letter sequences, word ends included, with their word; and each word's script."""
    chars = np.frombuffer((" " + " ".join(w.lower() for w in words) + " ").encode("utf-32-le", "replace"), np.uint32)
    chars = chars.astype(np.int64)
    gap = chars == 32
    word = np.cumsum(gap) - 1
    one = np.flatnonzero(~gap)
    two = np.flatnonzero(~(gap[:-1] & gap[1:]))
    three = np.flatnonzero(~gap[1:-1])
    codes = np.concatenate([chars[one] * 7919, chars[two] * 104729 + chars[two + 1] * 1299709 + 1,
                            chars[three] * 15485863 + chars[three + 1] * 32452843 + chars[three + 2] * 49979687 + 2])
    of = np.concatenate([word[one], np.where(gap[two + 1], word[two], word[two + 1]), word[three + 1]])
    codes ^= codes >> 15
    first = chars[np.flatnonzero(gap)[:-1] + 1]
    return codes * 2654435761 >> 7 & BUCKETS - 1, of, RANGE_SCRIPT[np.searchsorted(RANGES, first, "right") - 1]


def count_sequences(words: list[str], times: np.ndarray | None = None) -> list[np.ndarray]:
    """How often words, each taken ``times`` times, have a letter sequence of each bucket, and how many each script has."""
    if not words:
        return [np.zeros(BUCKETS), np.zeros(len(SCRIPT_NAMES))]
    bucket, of, script = _sequences(words)
    times = np.ones(len(words)) if times is None else times
    return [np.bincount(bucket, times[of], BUCKETS), np.bincount(script, times, len(SCRIPT_NAMES))]


@dataclass
class LanguageModel:
    """``scores`` has a row for each bucket and a column for each language; ``written`` says which scripts it uses."""

    languages: list[str]
    scores: np.ndarray
    written: np.ndarray

    @classmethod
    def fit(cls, texts: list[str], labels: list[str]) -> LanguageModel:
        """Every language weighs the same, whatever its share of the texts."""
        found = {language: count_sequences([]) for language in labels}
        for text, label in zip(texts, labels):
            for total, new in zip(found[label], count_sequences(WORD.findall(text))):
                total += new
        return cls.from_counts(found)

    @classmethod
    def from_counts(cls, found: dict[str, list[np.ndarray]]) -> LanguageModel:
        """From what ``count_sequences`` gives for all words of each language."""
        languages = sorted(found)
        counts = np.full((BUCKETS, len(languages)), 0.5)
        letters = np.zeros((len(SCRIPT_NAMES), len(languages)))
        for i, language in enumerate(languages):
            counts[:, i] += found[language][0]
            letters[:, i] += found[language][1]
        written = letters > 0.02 * np.maximum(letters.sum(0), 1)
        return cls(languages, np.log(counts / counts.sum(0)).astype(np.float32), written)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log likelihoods relative to the best language, bounded so that no single word decides a text. No columns if no
        language was learned."""
        if not self.languages:
            return np.zeros((len(words), 0))
        bucket, of, script = _sequences(words)
        total = np.stack([np.bincount(of, self.scores[bucket, i], len(words)) for i in range(len(self.languages))], 1)
        candidates = self.written[script]
        total = np.where(candidates | ~candidates.any(1, keepdims=True), total, -np.inf)
        return np.maximum(total - total.max(1, keepdims=True), -8.0)

    def table(self) -> WordTable:
        return WordTable(self.word_scores, len(self.languages))


def best_path(scores: np.ndarray, switch: float) -> list[tuple[int, int, int]]:
    """Stretches ``(first word, end, language)`` of the likeliest path with a penalty for each switch.

    If no stretch gains more than half a penalty in another language, one language takes all: each stretch of any other
    path gains less than the switches it needs.
    """
    best = int(scores.sum(0).argmax())
    gain = np.cumsum(scores - scores[:, best:best + 1], 0)
    low = np.minimum(np.minimum.accumulate(gain, 0), 0)
    low = np.concatenate([np.zeros((1, scores.shape[1])), low[:-1]])
    if (gain - low).max() <= switch / 2:
        return [(0, len(scores), best)]
    # walk forward: for each word the best sum that ends in each language, and whether it came by a switch
    total, came = scores[0].tolist(), []
    for row in scores[1:].tolist():
        top = max(total)
        from_, least = total.index(top), top - switch
        came.append((from_, [t < least for t in total]))
        total = [(least if t < least else t) + s for t, s in zip(total, row)]
    at = total.index(max(total))
    out, end = [], len(scores)
    for i in range(len(came), 0, -1):
        from_, switched = came[i - 1]
        if switched[at]:
            out.append((i, end, at))
            end, at = i, from_
    out.append((0, end, at))
    return out[::-1]


def label_languages(docs: DataFrame, model: LanguageModel, switch: float = SWITCH, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``(<key>, lang_pred, score, spans array<struct<start,end,lang>>)`` for every whole text.

    ``lang_pred`` is the language of most letters, ``score`` the share of letters in its stretches times the
    probability of the language for the text as a whole. ``spans`` gives character offsets, without gaps between
    stretches but for what stands between words. A text that is null or has no letter is ``und`` with score 0 and no
    spans; so is every text if no language was learned. Repeated rows and other columns have no influence.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, names = model.table(), model.languages
        for b in batches:
            texts = [t if isinstance(t, str) else "" for t in b["text"]]
            rows = []
            for lo, hi in in_chunks(texts):
                words = [WORD.findall(t) for t in texts[lo:hi]]
                scores = table.look_up([w for ws in words for w in ws]).astype(np.float64)
                at = 0
                for text_, ws in zip(texts[lo:hi], words):
                    own = scores[at:at + len(ws)]
                    at += len(ws)
                    if not ws or not names:
                        rows.append((UNKNOWN, 0.0, []))
                        continue
                    path = best_path(own, switch)
                    places = [m.span() for m in WORD.finditer(text_)] if len(path) > 1 else None
                    letters = np.zeros(len(names))
                    spans = []
                    for i, j, language in path:
                        letters[language] += sum(map(len, ws[i:j])) if places else 1
                        start, end = (places[i][0], places[j - 1][1]) if places else (
                            text_.index(ws[0]), text_.rindex(ws[-1]) + len(ws[-1]))
                        spans.append({"start": start, "end": end, "lang": names[language]})
                    pred = int(letters.argmax())
                    total = own.sum(0)
                    sure = 1 / np.exp(np.minimum(total - total[pred], 50)).sum()
                    rows.append((names[pred], float(letters[pred] / letters.sum() * min(1.0, sure)), spans))
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "spans"]).assign(key=b["key"].to_numpy())

    kind = docs.schema[key].dataType.simpleString()
    schema = f"lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>, key {kind}"
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(run, schema)
            .select(F.col("key").alias(key), "lang_pred", "score", "spans"))


def learn_languages(docs: DataFrame, per_language: int = 1000) -> LanguageModel:
    """Fit on at most twice ``per_language`` rows of each language in ``lang``, held-out rows excluded."""
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~is_held_out("doc_id"))
    rows = bounded_sample(labelled.select("doc_id", "lang", "text"), "lang", per_language).select("text", "lang").toPandas()
    return LanguageModel.fit(rows["text"].tolist(), rows["lang"].tolist())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    found = label_languages(docs, learn_languages(docs))
    return found.select("doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", "score",
                        F.size("spans").alias("n_spans"))
