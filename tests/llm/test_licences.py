import random
import re

import pytest

from tessera.llm.licences import NOTICES, find_licences

GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split(text):
    return [w for w in re.split(GAP, (text or "").lower()) if w]


def pairs(words):
    return set(zip(words, words[1:]))


def by_hand(text, notices, least):
    words, found = split(text), set()
    for label, notice in notices:
        known = split(notice)
        size = max(16, 1 << (len(known) - 1).bit_length())
        for at in range(0, len(words), size):
            share = len(pairs(known) & pairs(words[at:at + 2 * size])) / len(pairs(known))
            if share >= least:
                found.add((label, at, round(share, 9)))
    best = {}
    for label, at, share in found:
        best[label, at] = max(share, best.get((label, at), 0))
    return sorted((*k, v) for k, v in best.items())


@pytest.mark.parametrize("least", [0.9, 0.6])
def test_notices_equal_brute_force(spark, least):
    rng = random.Random(5)
    texts = [None, "", " .,", "the", "MIT\nLicense. mit-license; x", "été the General  Public LICENSE"]
    filler = "the of mit license under a software copy permission work über public general".split()
    for _ in range(150):  # made-up texts: filler with damaged notices at random places
        words = [rng.choice(filler) for _ in range(rng.randrange(90))]
        for _, notice in rng.sample(NOTICES, 2):
            kept = [w for w in notice.split() if rng.random() > rng.choice([0, 0, 0.05, 0.2])]
            at = rng.randrange(len(words) + 1)
            words[at:at] = kept
        texts.append(" ".join(words))
    rows = [(i % 40 or None, t, "x", 1) for i, t in enumerate(texts + texts[:9])]
    table = spark.createDataFrame(rows, "doc_id int, text string, row string, notices int")
    got = find_licences(table, least=least).collect()
    show = lambda found: sorted(map(str, found))
    assert show((r.doc_id, r.n_words, [(n.label, n.start, round(n.share, 9)) for n in r.notices]) for r in got) == show(
        (i, len(split(t)), by_hand(t, NOTICES, least)) for i, t, *_ in rows)
    assert sum(bool(r.notices) for r in got) > 100
    places = {r.doc_id: [tuple(p) for p in r.places] for r in find_licences(table.limit(6)).collect()}
    assert places == {None: [], 1: [], 2: [], 3: [], 4: [(0, "mit"), (2, "mit")], 5: [(2, "gpl")]}


def test_empty_table(spark):
    assert find_licences(spark.createDataFrame([], "doc_id int, text string")).count() == 0
