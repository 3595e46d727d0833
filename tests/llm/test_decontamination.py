import random
import re
from collections import Counter

from tessera.llm import decontamination
from tessera.llm.decontamination import find_items


def plain(docs, items, k=5):
    grams = lambda w: Counter(tuple(w[i:i + k]) for i in range(len(w) - k + 1))
    out = {}
    for d, text in docs:
        words = re.findall(r"\w+", (text or "").lower())
        for i, item in items:
            own = re.findall(r"\w+", (item or "").lower())
            if len(own) < k:
                continue
            want = grams(own)
            for at in range(max(1, len(words) - len(own) + 1)):
                have = grams(words[at:at + len(own)])
                alike = (have & want).total() / (have | want).total()
                if alike >= 0.8:
                    out[d, i] = max(out.get((d, i), 0), alike)
    return out


def test_matches_equal_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    vocabulary = ["w%d" % i for i in range(60)] + ["Über", "x"]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(prose(rng.randrange(5, 60)))) for i in range(25)]
    items += [(25, items[0][1]), (26, None), (27, ""), (28, "w1 w2"), (29, "a b a b a b a b a b a b")]
    docs = [(0, None), (1, ""), (2, items[3][1]), (3, items[4][1].upper().replace(" ", ", ")), (4, "a b " * 9)]
    for i in range(5, 120):
        words = prose(rng.randrange(0, 80))
        for _ in range(rng.randrange(0, 3)):
            passage = rng.choice(items[:25])[1].split()
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                at = rng.randrange(len(passage))
                passage[at:at + 1] = prose(rng.randrange(0, 3))
            words += passage + prose(rng.randrange(0, 20))
        docs.append((i, " ".join(words)))
    docs += [(i + 120, " ".join(items[i][1].split()[i % 2:][:-1])) for i in range(25)]
    want = plain(docs, items)
    table = spark.createDataFrame([(i, t, 1.0) for i, t in docs], "doc_id long, text string, item double")
    wanted = spark.createDataFrame(items, "item_id int, text string")
    for at_once in (50_000, 9):
        monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", at_once)
        got = {(r.doc_id, r["item"]): r.similarity for r in find_items(table, wanted).collect()}
        assert got == want and len(want) > 60
    assert find_items(table, wanted.limit(0)).count() == 0 == find_items(table.limit(0), wanted).count()


def test_item_with_a_word_missing_is_found_in_a_shorter_text(spark):
    words = ["w%d" % i for i in range(60)]
    docs = spark.createDataFrame([(1, " ".join(words[:-1])), (2, " ".join(words[:40]))], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(words))], "item_id int, text string")
    assert [tuple(r) for r in find_items(docs, items).collect()] == [(1, 7, 0, 59, 55 / 56)]
