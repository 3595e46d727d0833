"""The topic network of made-up citations, read back from XML, against a count by hand."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tessera.plans.citations import read_citations, topic_network, write_citations

SCHEMA = "id bigint, topics array<struct<major:string,name:string>>"
TOPICS = ["a & b", "<i>x</i>", 'say "it"', "it's", "É", "e", "Z", "z]]>", " led", "trail ", "ü;&amp;", "tab\tand", "日本", "0"]


def by_hand(rows, threshold):
    held = [{t for major, t in topics if major == "Y"} for _, topics in rows]
    total, each = len(rows), Counter(t for h in held for t in h)
    links = defaultdict(set)
    for a, b in combinations(each, 2):
        yy, ya, yb = sum(a in h and b in h for h in held), each[a], each[b]
        if yy and ya < total and yb < total:
            score = total * (yy * (total - ya - yb + yy) - (ya - yy) * (yb - yy) - total / 2) ** 2 / (
                ya * (total - ya) * yb * (total - yb))
            if score > threshold:
                links[a].add(b)
                links[b].add(a)
    out = {}
    for t in each:
        reached, new = {t}, [t]
        while new:
            new = [m for n in new for m in links[n] if m not in reached and not reached.add(m)]
        d = len(links[t])
        linked = sum(b in links[a] for a, b in combinations(links[t], 2))
        out[t] = (each[t], sum(n == each[t] for n in each.values()), d, pytest.approx(linked / (d * (d - 1) / 2) if d > 1 else 0.0),
                  min(reached, key=str.encode))
    return out


def test_network_of_citations_as_read_back(spark, tmp_path):
    rng, rows = random.Random(6), []
    for i in range(120):
        near = rng.randrange(len(TOPICS))
        names = [TOPICS[(near + rng.choice([0, 1, 1, 2, 5])) % len(TOPICS)] for _ in range(rng.randrange(6))]
        rows.append((i, [(rng.choice("YYYN"), n) for n in names]))
    path = f"{tmp_path}/xml"
    write_citations(spark.createDataFrame(rows, SCHEMA), path)
    assert sorted((r.id, [tuple(t) for t in r.topics]) for r in read_citations(spark, path).collect()) == rows
    for threshold, components in ((1.0, 1), (3.0, 9)):
        want = by_hand(rows, threshold)
        assert {r.topic: tuple(r)[1:] for r in topic_network(spark, path, threshold).collect()} == want
        assert len({w[4] for w in want.values()}) == components
