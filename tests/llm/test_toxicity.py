import random

import numpy as np

from tessera.llm.language import LanguageModel
from tessera.llm.toxicity import BUCKETS, SIZE, ToxicityModel, _buckets, learn_toxicity, score_toxicity

# Made-up words stand in for insults: any word that begins with "grum" or "zorb", and the pair "blue fish".
PLAIN = {"en": "the river of small towns with blue boats and old fish in it was calm".split(),
         "de": "der Fluss mit kleinen Booten und alten Häusern war an diesem Tag ruhig".split()}


def text(language, bad, rng):
    words = [rng.choice(PLAIN[language]) for _ in range(rng.randrange(5, 120))]
    if bad:
        words.insert(rng.randrange(len(words)), rng.choice(["grum", "Zorb"]) + rng.choice(["pel", "ing", "a", "tets"]))
    return " ".join(words)


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(3)
    rows = [(l, bad, text(l, bad, rng)) for l in PLAIN for bad in (0, 1) for _ in range(150)]
    languages = LanguageModel.fit([t for _, _, t in rows], [l for l, _, _ in rows])
    model = ToxicityModel.fit([t for _, _, t in rows], np.array([b for _, b, _ in rows]), np.ones(len(rows)), languages)
    new = [(i, bad, text(l, bad, rng)) for i, (l, bad) in enumerate([(l, b) for l in PLAIN for b in (0, 1)] * 40)]
    odd = [(1000, 0, None), (1001, 0, ""), (1002, 0, "12 !"), (1003, 1, "the old boats " * 20_000 + "grumpel")]
    docs = spark.createDataFrame(new + odd, "doc_id long, bad int, text string")
    got = score_toxicity(docs, model).collect()
    assert all(0 <= r.toxicity <= 1 for r in got)
    assert np.mean([(r.toxicity >= 0.5) == bool(r.bad) for r in got]) > 0.98
    assert len({r.toxicity for r in got if r.doc_id in (1000, 1001, 1002)}) == 1
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_neighbours_in_a_batch_do_not_matter():
    rng = random.Random(5)
    texts = [text("en", i % 2, rng) for i in range(60)]
    languages = LanguageModel.fit(texts, ["en"] * 60)
    model = ToxicityModel.fit(texts, np.arange(60) % 2, np.ones(60), languages)
    together = model.scores(texts + ["", "a"], model.table())
    alone = [model.scores([t], model.table())[0] for t in texts + ["", "a"]]
    assert np.allclose(together, alone, atol=1e-5)


def test_every_marked_text_is_learned_from(spark):
    # made-up words: each text has one that no other text has
    own = ["".join(chr(97 + int(d)) for d in f"{i:05d}"[::-1]) + "x" for i in range(6000)]
    docs = spark.createDataFrame([(i, f"{w} boat", "en") for i, w in enumerate(own)], "doc_id long, text string, lang string")
    model = learn_toxicity(docs, docs.selectExpr("doc_id", "cast(doc_id % 60 > 0 as int) AS toxic"))
    known = model.vectors[_buckets(own)[:, 0]].any(1)
    assert known.mean() > 0.6  # a fifth is held out, and a fifth of the rest sets the thresholds


def test_steps_of_words_that_share_a_bucket_follow_each_other():
    model = ToxicityModel.begin(np.zeros((2, BUCKETS)), np.array([1, 1]), LanguageModel.fit([], []))
    buckets = np.array([[1, 2, 3, 4], [5, 6, 7, 8], [4, 9, 10, 11], [12, 12, 13, 14]])
    steps = np.random.default_rng(2).normal(size=(4, SIZE)).astype(np.float32)
    vectors, seen = model.vectors.copy(), model.seen[0].copy()
    for own, g in zip(buckets, steps):
        seen[own] += g * g
        vectors[own] -= 0.1 * g / np.sqrt(seen[own])
    model._move(buckets, steps)
    assert np.array_equal(model.vectors, vectors) and np.array_equal(model.seen[0], seen)
