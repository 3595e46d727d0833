import itertools
import random

import numpy as np

from tessera.llm.language import LanguageModel, best_path, label_languages

EN = "the people of this town were walking through their old streets when the rain came down and nobody had thought"
DE = "die Leute dieser Stadt gingen durch ihre alten Straßen als der Regen kam und niemand hatte daran gedacht"
RU = "люди этого города шли по старым улицам когда начался дождь и никто об этом не подумал"


def prose(source, n, rng):
    return " ".join(rng.choice(source.split()) for _ in range(n))


def test_path_equals_brute_force():
    rng = np.random.default_rng(2)
    for _ in range(60):
        scores = rng.normal(0, 3, (6, 3))
        cost = lambda p: sum(scores[i, l] for i, l in enumerate(p)) - 4.0 * sum(a != b for a, b in zip(p, p[1:]))
        best = max(map(cost, itertools.product(range(3), repeat=6)))
        path = [l for i, j, l in best_path(scores, 4.0) for _ in range(i, j)]
        assert len(path) == 6 and abs(cost(path) - best) < 1e-9


def test_whole_and_mixed_texts(spark):
    rng = random.Random(4)
    texts = [prose(s, 40, rng) for s in (EN, DE, RU) for _ in range(20)]
    model = LanguageModel.fit(texts, ["en"] * 20 + ["de"] * 20 + ["ru"] * 20)
    mixed = prose(EN, 30, rng) + ". " + prose(DE, 30, rng) + "! " + prose(RU, 5, rng)
    rows = [(1, prose(EN, 9, rng)), (2, prose(DE, 9, rng)), (3, "Город"), (4, None), (5, " 12 !"), (6, mixed), (6, mixed),
            (7, "กขค"), (8, prose(DE, 30_000, rng))]
    docs = spark.createDataFrame([(i, t, "xx") for i, t in rows], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in label_languages(docs, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4, 5, 8)] == ["en", "de", "ru", "und", "und", "de"]
    assert [s.lang for s in got[6].spans] == ["en", "de", "ru"]
    cut = mixed.index(". ")
    assert abs(got[6].spans[0].end - cut) < 25 and got[6].spans[-1].end == len(mixed)
    assert all(0 <= r.score <= 1 for r in got.values()) and got[4].score == 0
    assert label_languages(docs.limit(0), model).count() == 0
