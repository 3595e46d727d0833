"""Property-graph operators over a pair of DataFrames: ``vertices(id, ...)`` and ``edges(src, dst, ...)``.

GraphX has no Python API, so every operator here is a join/aggregate plan that Catalyst optimises. Bounded-hop
questions (ego networks, wedges) are plain joins with no loop; two hops are searched in blocks of links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.skew import first_digits_type

vertex_type = first_digits_type

#: Links of each side that a block of the two-hop search holds, and the least number of blocks.
BLOCK_LINKS, LEAST_BLOCKS = 1 << 21, 24
#: Pairs that a block of it passes on at a time.
BATCH_FOUND = 1 << 19


def simple_undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Undirected simple graph: one row ``(a, b)`` with ``a < b`` per linked pair; self-links and repeats dropped."""
    return (edges.select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b"))
            .filter(F.col("a") != F.col("b")).distinct())


def symmetric(pairs: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Both directions ``(v, n)`` of every pair of an undirected edge list."""
    return (pairs.select(F.col(a).alias("v"), F.col(b).alias("n"))
            .unionByName(pairs.select(F.col(b).alias("v"), F.col(a).alias("n"))))


def adjacency(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct undirected neighbour rows ``(v, n)``, self-links dropped."""
    return symmetric(simple_undirected(edges, src, dst))


def endpoints(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Every vertex id that appears on either side of an edge, once: ``(vid)``."""
    return edges.select(F.col(src).alias("vid")).union(edges.select(F.col(dst).alias("vid"))).distinct()


def _two_hops(asks: DataFrame, links: DataFrame, rows_of: Callable[..., pd.DataFrame], schema: str,
              apart: bool = True) -> DataFrame:
    """Rows made from the vertices that each vertex reaches over a link of ``asks`` and then one of ``links``, block by block.

    Both hold distinct ``(v, n)``. With ``apart``, a vertex itself and those it has in ``asks`` don't count.

    A block holds the links of some asking vertices and those into some others. It marks what the neighbours of a vertex
    link to, so a vertex found over many of them is found once, and no path of two links is ever a row. ``rows_of`` takes
    vertices, for each of them the places of those found, and the ids and types of all places.
    """
    wide, tall = links.count() // BLOCK_LINKS + 1, asks.count() // BLOCK_LINKS + LEAST_BLOCKS
    part = lambda c, n: F.pmod(F.xxhash64(c), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    known = links.select(F.lit(False).alias("asks"), "v", "n", vertex_type("n").alias("kind"), part("n", wide).alias("column"),
                       each(tall).alias("row"))
    asking = asks.select(F.lit(True).alias("asks"), "v", "n", F.lit(0).alias("kind"), each(wide).alias("column"),
                        part("v", tall).alias("row"))

    def places(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(table, values), len(table) - 1)
        return at, table[at] == values

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, table, rest, vertices, found, waiting = [], None, None, [], [], 0

        def search(b: pd.DataFrame) -> Iterator[pd.DataFrame]:
            nonlocal waiting
            ids, kinds, middles, first, entries, mark = table
            v, n = b["v"].to_numpy(), b["n"].to_numpy()
            at, hit = places(middles, n)
            start, count = first[at], np.where(hit, first[at + 1] - first[at], 0)
            near, inside = places(ids, n)
            own, own_inside = places(ids, v)
            turns = (np.flatnonzero(np.diff(v)) + 1).tolist()
            for lo, hi in zip([0, *turns], [*turns, len(v)]):
                s, k = start[lo:hi], count[lo:hi]
                total = int(k.sum())
                if not total:
                    continue
                few = total < len(ids) // 64
                if few or hi - lo > 16:
                    reached = entries[np.repeat(s - np.cumsum(k) + k, k) + np.arange(total)]
                    mark[reached] = True
                else:
                    for a, c in zip(s.tolist(), k.tolist()):
                        mark[entries[a:a + c]] = True
                if apart:
                    mark[near[lo:hi][inside[lo:hi]]] = False
                    if own_inside[lo]:
                        mark[own[lo]] = False
                there = np.unique(reached[mark[reached]]) if few else np.flatnonzero(mark)
                mark[there] = False
                if len(there):
                    vertices.append(v[lo])
                    found.append(there)
                    waiting += len(there)
                if waiting > BATCH_FOUND or len(found) > 4096:
                    yield rows_of(np.array(vertices), found, ids, kinds)
                    vertices.clear()
                    found.clear()
                    waiting = 0

        for b in batches:
            if table is None:
                links = b[~b["asks"]]
                if len(links):
                    held.append(links)
                b = b[b["asks"]]
                if not len(b):
                    continue
                if not held:  # nothing to find in this block
                    continue
                links = pd.concat(held, ignore_index=True)
                held.clear()
                ids, one, entries = np.unique(links["n"].to_numpy(), return_index=True, return_inverse=True)
                middles, first = np.unique(links["v"].to_numpy(), return_index=True)  # rows come in order of v
                table = (ids, links["kind"].to_numpy()[one], middles, np.append(first, len(links)), entries.astype(np.int32),
                         np.zeros(len(ids), bool))
            b = b if rest is None else pd.concat([rest, b], ignore_index=True)
            last = (b["v"] == b["v"].iloc[-1]).to_numpy()  # its links may go on in the next batch
            rest = b[last]
            if not last.all():
                yield from search(b[~last])
        if rest is not None:
            yield from search(rest)
        if found:
            yield rows_of(np.array(vertices), found, table[0], table[1])

    return (known.unionByName(asking).repartitionById(wide * tall, F.col("row") * wide + F.col("column"))
            .sortWithinPartitions("asks", "v").select("asks", "v", "n", "kind").mapInPandas(run, schema))


def two_hop_pairs(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Ordered pairs ``(vid, other)`` at undirected distance exactly two. Hubs make their number grow with its square."""
    def pairs(vertices: np.ndarray, found: list[np.ndarray], ids: np.ndarray, kinds: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"vid": np.repeat(vertices, [len(f) for f in found]), "other": ids[np.concatenate(found)]})

    links = adjacency(edges, src, dst)
    return _two_hops(links, links, pairs, "vid long, other long")


def two_hop_counts(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(vid, other_type, neighbors)``: how many vertices of each type are at undirected distance exactly two."""
    links = adjacency(edges, src, dst)
    return reached_counts(links, links, apart=True)


def reached_counts(asks: DataFrame, links: DataFrame, apart: bool = False) -> DataFrame:
    """``(vid, other_type, neighbors)``: how many vertices of each type a vertex reaches over ``asks`` and then ``links``.

    Both hold distinct ``(v, n)``; with ``apart``, a vertex itself and those it has in ``asks`` don't count. Vertices are
    counted where they are found, so only counts travel.
    """
    def counts(vertices: np.ndarray, found: list[np.ndarray], ids: np.ndarray, kinds: np.ndarray) -> pd.DataFrame:
        table = np.stack([np.bincount(kinds[f], minlength=100) for f in found])
        i, kind = np.nonzero(table)
        return pd.DataFrame({"vid": vertices[i], "other_type": kind, "neighbors": table[i, kind]})

    return (_two_hops(asks, links, counts, "vid long, other_type int, neighbors long", apart)
            .groupBy("vid", "other_type").agg(F.sum("neighbors").alias("neighbors")))


def degrees(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(vid, in_degree, out_degree, degree)`` counting every edge row (parallel edges count)."""
    outd = edges.groupBy(F.col(src).alias("vid")).agg(F.count(F.lit(1)).alias("out_degree"))
    ind = edges.groupBy(F.col(dst).alias("vid")).agg(F.count(F.lit(1)).alias("in_degree"))
    return (ind.join(outd, "vid", "full")
            .select("vid", F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
                    F.coalesce("out_degree", F.lit(0)).alias("out_degree"))
            .withColumn("degree", F.col("in_degree") + F.col("out_degree")))


def triplets(edges: DataFrame, vertices: DataFrame, id_col: str = "vid", src: str = "src", dst: str = "dst",
             default: dict | None = None) -> DataFrame:
    """Edges with both endpoint attributes as ``src_<attr>`` / ``dst_<attr>`` columns.

    Endpoints without a vertex row get ``default`` values (a vertex row whose attribute is NULL keeps NULL).
    """
    attrs = [c for c in vertices.columns if c != id_col]
    default = default or {}
    out = edges
    for side, key in (("src", src), ("dst", dst)):
        v = vertices.select(F.col(id_col).alias(f"_{side}_id"), F.lit(True).alias(f"_{side}_hit"),
                            *[F.col(a).alias(f"{side}_{a}") for a in attrs])
        out = out.join(v, out[key] == v[f"_{side}_id"], "left")
        for a in attrs:
            if a in default:
                out = out.withColumn(f"{side}_{a}", F.when(F.col(f"_{side}_hit").isNull(), F.lit(default[a]))
                                     .otherwise(F.col(f"{side}_{a}")))
        out = out.drop(f"_{side}_id", f"_{side}_hit")
    return out


def subgraph(edges: DataFrame, vertices: DataFrame, vertex_pred: Column | None = None,
             edge_pred: Column | None = None, id_col: str = "vid", src: str = "src",
             dst: str = "dst") -> tuple[DataFrame, DataFrame]:
    """Keep vertices passing ``vertex_pred`` and edges passing ``edge_pred`` whose two ends are kept.

    An edge predicate never removes a vertex.
    """
    v = vertices if vertex_pred is None else vertices.filter(vertex_pred)
    e = edges if edge_pred is None else edges.filter(edge_pred)
    keep = v.select(F.col(id_col).alias("_k"))
    e = e.join(keep, e[src] == keep["_k"], "left_semi")
    e = e.join(keep, e[dst] == keep["_k"], "left_semi")
    return v, e


def expand(base: DataFrame, donor: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Base edges plus donor edges that touch a base vertex and are not already base edges.

    Output ``(src, dst, origin)`` with origin ``base`` or ``donor``; pairs are ordered.
    """
    b = base.select(src, dst).distinct()
    d = donor.select(src, dst).distinct().join(b, [src, dst], "left_anti")
    verts = endpoints(b, src, dst)
    ends_src = verts.select(F.col("vid").alias(src), F.lit(True).alias("_s"))
    ends_dst = verts.select(F.col("vid").alias(dst), F.lit(True).alias("_d"))
    touched = (d.join(ends_src, src, "left").join(ends_dst, dst, "left")
               .filter(F.col("_s").isNotNull() | F.col("_d").isNotNull()).select(src, dst))
    return (b.withColumn("origin", F.lit("base"))
            .unionByName(touched.withColumn("origin", F.lit("donor"))))


def ego_network(edges: DataFrame, source: int, radius: int = 2, src: str = "src", dst: str = "dst") -> DataFrame:
    """Vertices within ``radius`` undirected hops of ``source`` as ``(vid, hops_left)``.

    A bounded breadth-first search: each hop is one join of the frontier with the adjacency and one anti join
    against the visited set, so only the frontier is ever joined.
    """
    spark = edges.sparkSession
    adj = adjacency(edges, src, dst)
    visited = spark.range(1).select(F.lit(source).cast("long").alias("vid"), F.lit(radius).alias("hops_left"))
    present = endpoints(edges, src, dst).filter(F.col("vid") == F.lit(source)).select("vid")
    visited = visited.join(present, "vid", "left_semi")
    frontier = visited.select("vid")
    for hop in range(1, radius + 1):
        nxt = (frontier.join(adj, frontier.vid == adj.v).select(F.col("n").alias("vid")).distinct()
               .join(visited.select("vid"), "vid", "left_anti"))
        visited = visited.unionByName(nxt.select("vid", F.lit(radius - hop).alias("hops_left")))
        frontier = nxt
    return visited


def degree_oriented(pairs: DataFrame) -> DataFrame:
    """Orient each undirected pair ``(a, b)`` from the endpoint of lower (degree, id) to the higher one.

    Under this order every vertex has out-degree at most sqrt(2 * edges), so hubs never fan out: wedge joins on
    the oriented graph are bounded per key, which is what makes triangle listing safe on skewed graphs.
    Output ``(x, y, rx, ry)`` where ``rx``/``ry`` are the (degree, id) ranks.
    """
    deg = symmetric(pairs).groupBy("v").agg(F.count(F.lit(1)).alias("d"))
    da = deg.select(F.col("v").alias("a"), F.struct(F.col("d"), F.col("v")).alias("ra"))
    db = deg.select(F.col("v").alias("b"), F.struct(F.col("d"), F.col("v")).alias("rb"))
    e = pairs.join(da, "a").join(db, "b")
    lo_first = F.col("ra") < F.col("rb")
    return e.select(F.when(lo_first, F.col("a")).otherwise(F.col("b")).alias("x"),
                    F.when(lo_first, F.col("b")).otherwise(F.col("a")).alias("y"),
                    F.when(lo_first, F.col("ra")).otherwise(F.col("rb")).alias("rx"),
                    F.when(lo_first, F.col("rb")).otherwise(F.col("ra")).alias("ry"))


def triangles(pairs: DataFrame) -> DataFrame:
    """Every triangle of a simple undirected graph once, as ``(x, y, z)``."""
    o = degree_oriented(pairs)
    o1 = o.select("x", F.col("y").alias("y1"), F.col("ry").alias("r1"))
    o2 = o.select("x", F.col("y").alias("y2"), F.col("ry").alias("r2"))
    wedges = o1.join(o2, "x").filter(F.col("r1") < F.col("r2"))
    close = o.select(F.col("x").alias("y1"), F.col("y").alias("y2"))
    return wedges.join(close, ["y1", "y2"]).select("x", F.col("y1").alias("y"), F.col("y2").alias("z"))


def triangle_counts(pairs: DataFrame) -> DataFrame:
    """Triangles through each vertex that has an edge: ``(vid, triangles)``, zeros included."""
    tri = triangles(pairs)
    per = (tri.select(F.explode(F.array("x", "y", "z")).alias("vid"))
           .groupBy("vid").agg(F.count(F.lit(1)).alias("triangles")))
    return (endpoints(pairs, "a", "b").join(per, "vid", "left")
            .select("vid", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles")))


def common_neighbor_counts(pairs: DataFrame) -> DataFrame:
    """Per edge ``(u < v)``, the number of vertices adjacent to both (the triangles on that edge)."""
    tri = triangles(pairs)
    sides = tri.select(F.explode(F.array(
        F.struct(F.least("x", "y").alias("u"), F.greatest("x", "y").alias("v")),
        F.struct(F.least("x", "z").alias("u"), F.greatest("x", "z").alias("v")),
        F.struct(F.least("y", "z").alias("u"), F.greatest("y", "z").alias("v")))).alias("e")).select("e.u", "e.v")
    per = sides.groupBy("u", "v").agg(F.count(F.lit(1)).alias("common"))
    return (pairs.select(F.col("a").alias("u"), F.col("b").alias("v")).join(per, ["u", "v"], "left")
            .select("u", "v", F.coalesce("common", F.lit(0)).cast("long").alias("common")))


def laplacian(pairs: DataFrame) -> DataFrame:
    """Sparse ``D - A`` of a simple undirected graph as ``(i, j, value)``."""
    sym = symmetric(pairs)
    diag = sym.groupBy(F.col("v").alias("i")).agg(F.count(F.lit(1)).cast("double").alias("value")) \
        .select("i", F.col("i").alias("j"), "value")
    off = sym.select(F.col("v").alias("i"), F.col("n").alias("j"), F.lit(-1.0).alias("value"))
    return diag.unionByName(off)
