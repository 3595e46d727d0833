"""Graph operators on small hand-made graphs, checked against known answers and brute force."""

import random
import statistics
from collections import Counter, defaultdict, deque

import pytest
from pyspark.sql import functions as F

from tessera.operators import graph as G
from tessera.operators import iterative as I
from tessera.plans import identity, payments


def edges(spark, text):
    rows = []
    for tok in text.split():
        a, rest = tok.split(">")
        b, _, w = rest.partition(":")
        rows.append((int(a), int(b), float(w) if w else 1.0))
    return spark.createDataFrame(rows, "src long, dst long, weight double")


def as_dict(df, k, v):
    return {r[k]: r[v] for r in df.collect()}


def test_two_hop_pairs(spark):
    e = edges(spark, "1>2 1>3 2>3 3>4 3>5 3>6 4>5 5>6 7>8 7>9 8>9")
    got = defaultdict(set)
    for r in G.two_hop_pairs(e).collect():
        got[r.vid].add(r.other)
    assert got[1] == {4, 5, 6} and got[2] == {4, 5, 6}
    assert got[4] == {1, 2, 6} and got[5] == {1, 2} and got[6] == {1, 2, 4}
    assert 7 not in got and 8 not in got


def test_two_hop_salting_is_exact(spark):
    """Forcing every key to be hot gives the same pairs as the plain join."""
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 30), rnd.randint(0, 30)) for _ in range(150)]
    e = spark.createDataFrame(rows, "src long, dst long")
    plain = {tuple(r) for r in G.two_hop_pairs(e).collect()}
    spark.conf.set("tessera.skew.hotKeyRows", "2")
    try:
        salted = {tuple(r) for r in G.two_hop_pairs(e).collect()}
    finally:
        spark.conf.unset("tessera.skew.hotKeyRows")
    assert plain == salted and plain


def test_typed_two_hop(spark):
    e = edges(spark, "111>122 111>133 122>133 133>144 133>155 133>116 144>155 155>116 177>188 177>199 188>199")
    pairs = G.two_hop_pairs(e)
    counts = (pairs.groupBy("vid", G.vertex_type("other").alias("t")).count()
              .filter(F.col("vid") == 144).collect())
    assert {r.t: r["count"] for r in counts} == {11: 2, 12: 1}


def test_degrees(spark):
    e = edges(spark, "2>1 3>1 4>1 5>1 1>2 4>3 5>3 1>4")
    d = G.degrees(e)
    assert as_dict(d, "vid", "in_degree") == {1: 4, 2: 1, 3: 2, 4: 1, 5: 0}
    assert as_dict(d, "vid", "degree") == {1: 6, 2: 2, 3: 3, 4: 3, 5: 2}


def test_components(spark):
    e = edges(spark, "1>2 2>3 3>1 4>5 5>6 6>7")
    assert as_dict(I.connected_components(e), "vid", "component") == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4, 7: 4}
    assert as_dict(I.strongly_connected_components(e), "vid", "component") == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7}


def test_shortest_distances(spark):
    e = edges(spark, "2>1:7 2>4:2 3>2:4 3>6:3 4>1:1 5>2:2 5>3:8 5>6:3")
    got = as_dict(I.shortest_paths(e, 5), "vid", "distance")
    assert got == {1: 5, 2: 2, 3: 8, 4: 4, 5: 0, 6: 3}
    paths = as_dict(I.shortest_paths(e, 5, with_paths=True), "vid", "path")
    assert paths[1] == [5, 2, 4, 1] and paths[5] == [5]


def test_ego_network(spark):
    e = edges(spark, "1>2 2>3 1>4 3>5 2>8 8>7 4>5 5>6 6>7 3>7 4>3")
    got = as_dict(G.ego_network(e.select("src", "dst"), 1, 2), "vid", "hops_left")
    assert got == {1: 2, 2: 1, 4: 1, 3: 0, 5: 0, 8: 0}


def test_expand(spark):
    donor = edges(spark, "1>2 1>3 2>4 3>5 4>5 5>6")
    base = edges(spark, "1>2 1>3 3>4")
    got = {(r.src, r.dst, r.origin) for r in G.expand(base, donor).collect()}
    assert got == {(1, 2, "base"), (1, 3, "base"), (3, 4, "base"), (2, 4, "donor"), (3, 5, "donor"), (4, 5, "donor")}


def _brute(n, rows):
    adj = defaultdict(set)
    out = defaultdict(set)
    for a, b in rows:
        out[a].add(b)
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    verts = {v for r in rows for v in r}
    comp = {}
    for v in sorted(verts):
        if v in comp:
            continue
        q = deque([v])
        comp[v] = v
        while q:
            x = q.popleft()
            for y in adj[x]:
                if y not in comp:
                    comp[y] = v
                    q.append(y)

    def reach(s):
        seen, q = {s}, deque([s])
        while q:
            x = q.popleft()
            for y in out[x]:
                if y not in seen:
                    seen.add(y)
                    q.append(y)
        return seen
    r = {v: reach(v) for v in verts}
    scc = {v: min(u for u in verts if u in r[v] and v in r[u]) for v in verts}
    tri = {v: sum(1 for a in adj[v] for b in adj[v] if a < b and b in adj[a]) for v in verts if adj[v]}
    return comp, scc, tri


@pytest.mark.parametrize("seed", [1, 2])
def test_against_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = [(rnd.randint(0, 25), rnd.randint(0, 25)) for _ in range(45)]
    e = spark.createDataFrame(rows, "src long, dst long")
    comp, scc, tri = _brute(25, rows)
    assert as_dict(I.connected_components(e), "vid", "component") == comp
    assert as_dict(I.strongly_connected_components(e), "vid", "component") == scc
    assert as_dict(G.triangle_counts(G.simple_undirected(e)), "vid", "triangles") == tri


def test_pagerank_fixed_point(spark):
    e = edges(spark, "1>2 2>3 3>1 3>4 4>1 5>1")
    r = as_dict(I.pagerank(e.select("src", "dst"), tol=1e-9), "vid", "rank")
    outdeg = {1: 1, 2: 1, 3: 2, 4: 1, 5: 1}
    ins = {1: [3, 4, 5], 2: [1], 3: [2], 4: [3], 5: []}
    for v, us in ins.items():
        assert r[v] == pytest.approx(0.15 + 0.85 * sum(r[u] / outdeg[u] for u in us), abs=1e-6)
    assert r[5] == pytest.approx(0.15)


def test_label_propagation_ties_go_to_smallest(spark):
    e = edges(spark, "1>2 2>3")
    got = as_dict(I.label_propagation(e.select("src", "dst"), rounds=1), "vid", "label")
    assert got == {1: 2, 2: 1, 3: 2}


def test_two_hops_in_many_blocks(spark, monkeypatch):
    """Hubs, repeated links and self-links, in blocks of few links; paths of two links are never joined into rows."""
    rng = random.Random(3)
    links = [(11_000 + i, rng.choice([17_000, 17_001, 18_000 + i % 7])) for i in range(60)] + [(11_001, 11_001), (17_000, 11_000)]
    links += links[:9] + [(rng.randrange(11_000, 11_060), rng.randrange(18_000, 18_007)) for _ in range(40)]
    near = defaultdict(set)
    for a, b in links:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    want = {(v, o) for v in near for m in near[v] for o in near[m] if o != v and o not in near[v]}
    e = spark.createDataFrame(links, "src long, dst long")
    for size in (G.BLOCK_LINKS, 40):
        monkeypatch.setattr(G, "BLOCK_LINKS", size)
        pairs = G.two_hop_pairs(e)
        assert sorted(map(tuple, pairs.collect())) == sorted(want)
        assert "Join" not in pairs._jdf.queryExecution().toString()
        counts = {(r.vid, r.other_type): r.neighbors for r in G.two_hop_counts(e).collect()}
        assert counts == Counter((v, o // 1000) for v, o in want)


def test_path_lengths_equal_a_search_from_each_vertex(spark, monkeypatch, tmp_path):
    """Sources fill several rows of bits; pairs of two sampled vertices count once."""
    monkeypatch.setattr(I, "HOP_WORDS", 1)
    rng = random.Random(8)
    links = {(rng.randrange(150), rng.randrange(150)) for _ in range(170)}
    near = {v: set() for link in links for v in link}
    for a, b in links - {(a, b) for a, b in links if a == b}:
        near[a].add(b)
        near[b].add(a)
    pairs = {}
    for start in near:
        front, seen, far = {start}, {start}, 0
        while front:
            pairs.update({(min(start, v), max(start, v)): far for v in front})
            front = {n for v in front for n in near[v]} - seen
            seen |= front
            far += 1
    spark.createDataFrame(sorted(links), "src long, dst long").write.parquet(str(tmp_path / "transfers.parquet"))
    got = payments.sampled_path_lengths(spark, str(tmp_path), fraction=1.0).collect()
    assert {r.distance: r.pairs for r in got} == Counter(pairs.values())
    lengths = [d for d in pairs.values() if d]
    for r in got:
        assert (r.nonzero_pairs, r.max_length) == (len(lengths), max(lengths))
        assert abs(r.mean_length - statistics.mean(lengths)) < 1e-9 and abs(r.stddev_length - statistics.stdev(lengths)) < 1e-9


def test_device_counters_never_join_paths(spark, monkeypatch):
    """An account shared by devices and attributes; an attribute reached over two accounts counts once."""
    rows = [(11_001, 17_000 + i, "login", "11-17") for i in range(6)] + [(11_002, 17_000, "reg", "11-17")]
    rows += [(a, 12_000 + i, "login", "11-12") for a in (11_001, 11_002) for i in range(4)] + [(11_002, 18_000, "reg", "11-18")]
    e = spark.createDataFrame(rows + rows[:3], "src long, dst long, source string, type_pair string")
    names = spark.createDataFrame([(17_000, " made-up device ")], "vid long, value_text string")
    found = []
    monkeypatch.setattr(identity, "reached_counts", lambda *links: found.append(G.reached_counts(*links)) or found[-1])
    got = {(r.ufpd, r.column_name): r.column_value for r in identity.device_counters(e, names).collect()}
    want = {(str(17_000 + i), c): n for i in range(1, 6)
            for c, n in (("fpRelLoginUserInAll", 1), ("fpRelUserInAll", 1), ("fpRelMobileInAll", 4))}
    first = {"fpRelLoginUserInAll": 1, "fpRelRegUserInAll": 1, "fpRelUserInAll": 2, "fpRelMobileInAll": 4, "fpRelIpInAll": 1}
    assert got == want | {("made-up device", c): n for c, n in first.items()}
    assert "Join" not in found[0]._jdf.queryExecution().toString()
