import random

import xxhash

from tessera.llm.simhash import fingerprint, near_duplicates


def plain(text, k):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split(" ")
    words = [w for x in words for w in x.replace("\n", " ").replace("\t", " ").split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    h = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << i for i in range(64) if 2 * sum(x >> i & 1 for x in h) > len(h))


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    words = ["Alpha", "bêta", "c d", "delta", "E", "f.", "g", "h", "ij", "k"]
    texts = [None, "", " \n", "one", "ONE", "a b c d", "a b c d"]
    base = [rng.choice(words) for _ in range(400)]
    for _ in range(120):
        own = list(base) if rng.random() < 0.5 else [rng.choice(words) for _ in range(rng.randrange(1, 300))]
        for _ in range(rng.randrange(0, 12)):
            own[rng.randrange(len(own))] = rng.choice(words)
        texts.append(rng.choice([" ", "\n", "\t "]).join(own))
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)]
    fps = {i: plain(t, 4) for i, t, _ in rows}
    assert all(fingerprint(t, 4) & (2**64 - 1) == fps[i] for i, t, _ in rows)
    for bits in (0, 3, 4, 9):
        parent = {i: i for i in fps}

        def root(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for i in fps:
            for j in fps:
                if (fps[i] ^ fps[j]).bit_count() <= bits:
                    a, b = sorted((root(i), root(j)))
                    parent[b] = a
        docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
        got = {r.doc_id: r.component_id for r in near_duplicates(docs, 4, bits).collect()}
        assert got == {i: root(i) for i in fps}
    assert len(set(got.values())) > 1


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
