import numpy as np

from tessera.llm import embeddings
from tessera.llm.embeddings import link_vectors


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE", 25)
    rng = np.random.default_rng(7)
    centres = rng.normal(0, 1, (12, 9))
    rows = []
    for i in range(260):
        v = centres[rng.integers(12)] + rng.normal(0, rng.choice([0.0, 0.1, 0.3]), 9)
        rows.append((i, ["a", "b", None][min(2, int(rng.integers(12)) // 5)], (v * rng.choice([1, 1, 1e-3])).tolist()))
    rows += [(300, "a", None), (301, "a", []), (302, "a", [0.0] * 9), (303, "a", [float("nan")] * 9),
             (304, "a", [None] + [1.0] * 8), (305, "a", [float("inf")] * 9), (306, "a", [1e200] * 9), (307, "a", [2.0] * 9)]
    unit = {i: (g, np.array(v) / np.abs(v).max()) for i, g, v in rows
            if g and v and None not in v and np.isfinite(v).all() and any(v)}
    parent, links = {i: i for i, _, _ in rows}, dict.fromkeys((r[0] for r in rows), 0)

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, (g, v) in unit.items():
        for j, (h, w) in unit.items():
            if i != j and g == h and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.93:
                links[i] += 1
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, label string, embedding array<double>, n int")
    got = link_vectors(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        i: (links[i], root(i), root(i) == i) for i in parent}
    assert len(got) == len(rows) and links[306] == 1
    assert link_vectors(table.limit(0)).count() == 0
