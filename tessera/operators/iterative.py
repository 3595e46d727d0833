"""Iterative graph algorithms as DataFrame loops.

Every loop joins only what changed in the previous round (the frontier), cuts lineage with a reliable
checkpoint into the shared folder each round, and raises instead of returning an unconverged answer when the
round limit is reached. Only bounded values (a change count, a maximum delta) reach the driver per round.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

import os
import uuid
from functools import reduce

from tessera.operators.graph import adjacency, endpoints
from tessera.session import shared_dir


#: Words of 64 sources in one row of a search from many sources.
HOP_WORDS = 16


class NotConverged(RuntimeError):
    """Raised when an iterative algorithm reaches its round limit."""


def materialize(df: DataFrame) -> DataFrame:
    """Write a table as Parquet under the shared folder and read it back.

    This bounds the lineage a lost executor has to replay, and it resets the optimizer's size estimates
    (``checkpoint()`` carries them over, and over many join rounds they compound until planning fails).
    """
    spark = df.sparkSession
    path = os.path.join(shared_dir(spark), "loops", uuid.uuid4().hex)
    df.write.parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    out._written_to = path
    return out


def release(df: DataFrame) -> None:
    """Delete the files behind a table that ``materialize`` returned, once nothing reads them any more."""
    path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(df._written_to)
    path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 100) -> DataFrame:
    """Weakly connected components ``(vid, component)`` labelled by the smallest reachable vertex id.

    Alternates two regroupings of the links. The first hangs every larger neighbour of a vertex on the smallest
    vertex it knows; the second does the same for its smaller neighbours. Links turn into stars around the
    smallest ids, in a number of rounds that grows with the logarithm of the longest chain. A round only groups
    by minimum and joins, so a hub is never gathered in one place.
    """
    verts = endpoints(edges, src, dst)
    a, b = F.col(src), F.col(dst)
    links = materialize(edges.filter(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    seal = None
    for _ in range(max_rounds):
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        wide = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = wide.groupBy("u").agg(F.min("v").alias("m"))
        near = wide.join(low, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                                            F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
                                          .alias("e")).select("e.*").filter("u > v").distinct()
        old, links = links, materialize(near)
        release(old)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seal:
            return verts.join(links.select(F.col("u").alias("vid"), "v"), "vid", "left").select(
                "vid", F.coalesce("v", "vid").alias("component"))
        seal = now
    raise NotConverged(f"connected components did not converge in {max_rounds} rounds")


def pagerank(edges: DataFrame, reset: float = 0.15, tol: float = 1e-4, max_rounds: int = 300,
             src: str = "src", dst: str = "dst") -> DataFrame:
    """Unnormalised PageRank ``r(v) = reset + (1 - reset) * sum r(u) / outdeg(u)`` over distinct links.

    Dangling rank is not redistributed. Iterates until no rank moves by more than ``tol``. Edges are
    partitioned by source once and kept; ranks are partitioned the same way, so each round shuffles only the
    per-destination contributions.
    """
    spark = edges.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    e = edges.select(F.col(src).alias("vid"), F.col(dst).alias("dst")).distinct().filter(F.col("vid") != F.col("dst"))
    outd = e.groupBy("vid").agg((F.lit(1.0) / F.count(F.lit(1))).alias("w"))
    e = e.join(outd, "vid").repartition(n_parts, "vid").persist(StorageLevel.MEMORY_AND_DISK)
    verts = endpoints(edges, src, dst).repartition(n_parts, "vid").persist(StorageLevel.MEMORY_AND_DISK)
    ranks = materialize(verts.withColumn("rank", F.lit(1.0)))

    def step(r: DataFrame) -> DataFrame:
        contrib = (e.join(r.select("vid", "rank"), "vid").groupBy(F.col("dst").alias("vid"))
                   .agg(F.sum(F.col("rank") * F.col("w")).alias("_s")))
        new_rank = F.lit(reset) + F.lit(1.0 - reset) * F.coalesce("_s", F.lit(0.0))
        return r.select("vid", "rank").join(contrib, "vid", "left").select(
            "vid", new_rank.alias("rank"), F.abs(F.col("rank") - new_rank).alias("_delta"))

    # two rounds per materialisation: half the jobs, lineage stays two rounds deep
    for _ in range(0, max_rounds, 2):
        ranks = materialize(step(step(ranks).drop("_delta")))
        delta = ranks.agg(F.max("_delta")).first()[0]
        ranks = ranks.drop("_delta")
        if delta is None or delta < tol:
            e.unpersist()
            return ranks
    raise NotConverged(f"pagerank did not converge to {tol} in {max_rounds} rounds")


def shortest_paths(edges: DataFrame, source: int, weight: str = "weight", with_paths: bool = False,
                   max_rounds: int = 10_000, src: str = "src", dst: str = "dst") -> DataFrame:
    """Single-source shortest distances (and optionally paths) over positive directed weights.

    Frontier Bellman-Ford: only vertices whose best (distance, path) improved in the last round relax their
    out-edges. Among equal distances the lexicographically smallest vertex sequence wins. Returns reachable
    vertices only: ``(vid, distance[, path])``.
    """
    spark = edges.sparkSession
    w = (edges.groupBy(F.col(src).alias("vid"), F.col(dst).alias("to")).agg(F.min(weight).alias("w"))
         .persist(StorageLevel.MEMORY_AND_DISK))
    cols = [F.lit(source).cast("long").alias("vid"), F.lit(0).cast("long").alias("distance")]
    if with_paths:
        cols.append(F.array(F.lit(source).cast("long")).alias("path"))
    best = materialize(spark.range(1).select(*cols))
    frontier = best
    key = ["distance", "path"] if with_paths else ["distance"]
    for _ in range(max_rounds):
        step = frontier.join(w, "vid")
        cand_cols = [(F.col("distance") + F.col("w")).alias("distance")]
        if with_paths:
            cand_cols.append(F.concat("path", F.array("to")).alias("path"))
        cand = (step.select(F.col("to").alias("vid"), F.struct(*cand_cols).alias("_c"))
                .groupBy("vid").agg(F.min("_c").alias("_c")))
        old = best.select("vid", F.struct(*key).alias("_o"))
        state = materialize(old.join(cand, "vid", "full")
                     .select("vid", F.when(F.col("_o").isNull() | (F.col("_c") < F.col("_o")), F.col("_c"))
                             .otherwise(F.col("_o")).alias("_b"),
                             (F.col("_c").isNotNull() & (F.col("_o").isNull() | (F.col("_c") < F.col("_o"))))
                             .alias("_changed")))
        best = state.select("vid", *[F.col(f"_b.{k}").alias(k) for k in key])
        frontier = state.filter("_changed").select("vid", *[F.col(f"_b.{k}").alias(k) for k in key])
        if frontier.isEmpty():
            w.unpersist()
            return best
    raise NotConverged(f"shortest paths did not settle in {max_rounds} rounds")


def nearest_labelled(edges: DataFrame, labelled: DataFrame, max_rounds: int = 10_000, src: str = "src",
                     dst: str = "dst") -> DataFrame:
    """Fewest undirected links from each vertex to a vertex of each label: ``(vid, nearest map<label, int>)``.

    ``labelled`` holds ``(vid, label)``. All labels spread in one loop, a link further each round. What a round reaches
    can only have been reached in the two rounds before it, so only those are compared, and a round costs what its own
    frontier costs. Vertices that reach no label have no row. The number of labels bounds a map.
    """
    spark = edges.sparkSession
    links = materialize(adjacency(edges, src, dst).select(F.col("v").alias("vid"), "n"))
    level = materialize(labelled.select("vid", "label", F.lit(0).alias("distance")).distinct())
    levels, before = [level], level
    for distance in range(1, max_rounds + 1):
        reached = links.join(level, "vid").select(F.col("n").alias("vid"), "label").distinct()
        for known in (level, before):
            reached = reached.join(known, ["vid", "label"], "left_anti")
        before, level = level, materialize(reached.withColumn("distance", F.lit(distance)))
        if level.isEmpty():
            release(links)
            found = spark.read.schema(level.schema).parquet(*[f._written_to for f in levels])
            return found.groupBy("vid").agg(
                F.map_from_entries(F.array_sort(F.collect_list(F.struct("label", "distance")))).alias("nearest"))
        levels.append(level)
    raise NotConverged(f"labels still spread after {max_rounds} rounds")


def _propagate_min(edges: DataFrame, labels: DataFrame, max_rounds: int) -> DataFrame:
    """Push the minimum label forward along directed ``(vid -> to)`` edges until nothing changes."""
    frontier = labels
    for _ in range(max_rounds):
        msgs = (frontier.join(edges, "vid").groupBy(F.col("to").alias("vid")).agg(F.min("label").alias("_m")))
        state = materialize(labels.join(msgs, "vid", "left")
                     .select("vid", F.least("label", F.coalesce("_m", "label")).alias("label"),
                             F.coalesce(F.col("_m") < F.col("label"), F.lit(False)).alias("_changed")))
        labels = state.select("vid", "label")
        frontier = state.filter("_changed").select("vid", "label")
        if frontier.isEmpty():
            return labels
    raise NotConverged(f"label propagation did not settle in {max_rounds} rounds")


def strongly_connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                                  max_rounds: int = 1000) -> DataFrame:
    """Strongly connected components ``(vid, component)`` labelled by their smallest member id.

    Each outer round first trims vertices without an in- or out-link (they are singletons), then spreads the
    minimum id forward (``fw``: smallest vertex that reaches v) and backward (``bw``: smallest vertex v
    reaches) in one joint loop. When ``fw(v) == bw(v) == m``, m and v reach each other and m is the smallest
    of all v's ancestors, so m labels v's component. At least the smallest vertex of every weak component is
    settled per round; settled vertices are removed and the rest is processed again.
    """
    e = (edges.select(F.col(src).alias("vid"), F.col(dst).alias("to")).filter(F.col("vid") != F.col("to"))
         .distinct())
    verts = endpoints(edges, src, dst)
    settled = []
    e = materialize(e)
    for _ in range(max_rounds):
        live = materialize(e.select("vid").distinct().join(e.select(F.col("to").alias("vid")).distinct(), "vid"))
        if live.isEmpty():
            break
        e = materialize(e.join(live, "vid", "left_semi").join(live.withColumnRenamed("vid", "to"), "to", "left_semi"))
        back = e.select(F.col("to").alias("vid"), F.col("vid").alias("to"))
        labels = live.select("vid", F.col("vid").alias("fw"), F.col("vid").alias("bw"))
        fwd, bwd = labels.select("vid", "fw"), labels.select("vid", "bw")
        for _ in range(max_rounds):
            fm = fwd.join(e, "vid").groupBy(F.col("to").alias("vid")).agg(F.min("fw").alias("_f"))
            bm = bwd.join(back, "vid").groupBy(F.col("to").alias("vid")).agg(F.min("bw").alias("_b"))
            state = materialize(labels.join(fm, "vid", "left").join(bm, "vid", "left").select(
                "vid", F.least("fw", F.coalesce("_f", "fw")).alias("fw"), F.least("bw", F.coalesce("_b", "bw")).alias("bw"),
                F.coalesce(F.col("_f") < F.col("fw"), F.lit(False)).alias("_cf"),
                F.coalesce(F.col("_b") < F.col("bw"), F.lit(False)).alias("_cb")))
            labels = state.select("vid", "fw", "bw")
            fwd = state.filter("_cf").select("vid", "fw")
            bwd = state.filter("_cb").select("vid", "bw")
            if state.filter(F.col("_cf") | F.col("_cb")).isEmpty():
                break
        else:
            raise NotConverged("strongly connected components: labels did not settle")
        found = materialize(labels.filter(F.col("fw") == F.col("bw")).select("vid", F.col("fw").alias("component")))
        settled.append(found)
        e = e.join(found.select("vid"), "vid", "left_anti").join(found.select(F.col("vid").alias("to")), "to",
                                                                 "left_anti")
    else:
        raise NotConverged(f"strongly connected components did not finish in {max_rounds} rounds")
    out = verts.withColumn("component", F.lit(None).cast("long"))
    if settled:
        done = settled[0]
        for f in settled[1:]:
            done = done.unionByName(f)
        out = verts.join(done, "vid", "left")
    return out.select("vid", F.coalesce("component", "vid").alias("component"))


def label_propagation(edges: DataFrame, rounds: int = 20, src: str = "src", dst: str = "dst") -> DataFrame:
    """Synchronous label propagation: each round every vertex takes the label most of its neighbours held
    (smallest label on ties); vertices without neighbours keep their own. Returns ``(vid, label)``."""
    adj = adjacency(edges, src, dst).persist(StorageLevel.MEMORY_AND_DISK)
    labels = materialize(endpoints(edges, src, dst).withColumn("label", F.col("vid")))
    for i in range(rounds):
        counts = (adj.join(labels.select(F.col("vid").alias("n"), "label"), "n")
                  .groupBy("v", "label").agg(F.count(F.lit(1)).alias("_k")))
        best = (counts.groupBy(F.col("v").alias("vid"))
                .agg(F.max(F.struct(F.col("_k"), (-F.col("label")).alias("_neg"))).alias("_b"))
                .select("vid", (-F.col("_b._neg")).alias("_new")))
        labels = labels.join(best, "vid", "left").select("vid", F.coalesce("_new", "label").alias("label"))
        labels = materialize(labels)
    adj.unpersist()
    return labels


def multi_source_hops(edges: DataFrame, sources: DataFrame, max_rounds: int = 10_000,
                      src: str = "src", dst: str = "dst") -> DataFrame:
    """Undirected hop distances from every vertex of ``sources``, packed: ``(vid, dist, part, origins array<long>)``.

    ``sources`` holds ``(vid, number)``, numbered from 0. Bit ``b`` of word ``w`` in ``origins`` stands for the source with
    the number ``(part * HOP_WORDS + w) * 64 + b``, so one row holds up to 1,024 distances. Vertices that a source reaches
    in a round can only have been reached in the two rounds before it, so only those are compared. Reachable vertices only.
    """
    spark = edges.sparkSession
    links = materialize(adjacency(edges, src, dst).select(F.col("v").alias("vid"), "n"))
    words = [f"w{i}" for i in range(HOP_WORDS)]
    bit = F.expr("shiftleft(1L, cast(number % 64 as int))")
    word = F.floor(F.col("number") / 64) % HOP_WORDS
    level = materialize(sources.select("vid", F.floor(F.col("number") / (64 * HOP_WORDS)).alias("part"), *[
        F.when(word == i, bit).otherwise(F.lit(0).cast("long")).alias(w) for i, w in enumerate(words)], F.lit(0).alias("dist")))
    levels, before = [level], level
    for dist in range(1, max_rounds + 1):
        reached = (links.join(level, "vid").groupBy(F.col("n").alias("vid"), "part")
                   .agg(*[F.bit_or(w).alias(w) for w in words]))
        for known in (level, before):
            old = known.select("vid", "part", *[F.col(w).alias(f"old_{w}") for w in words])
            reached = reached.join(old, ["vid", "part"], "left").select("vid", "part", *[
                F.col(w).bitwiseAND(F.bitwise_not(F.coalesce(f"old_{w}", F.lit(0).cast("long")))).alias(w) for w in words])
        new = reached.filter(reduce(Column.__or__, [F.col(w) != 0 for w in words]))
        before, level = level, materialize(new.withColumn("dist", F.lit(dist)))
        if level.isEmpty():
            release(links)
            return (spark.read.schema(level.schema).parquet(*[f._written_to for f in levels])
                    .select("vid", "dist", "part", F.array(*words).alias("origins")))
        levels.append(level)
    raise NotConverged("breadth-first search did not finish")


def laplacian_eigenvectors(adj: DataFrame, k: int, tol: float = 1e-3, max_rounds: int = 200, seed: int = 11) -> DataFrame:
    """``(vid, x)``: the entries of the ``k`` smallest eigenvectors of the Laplacian of symmetric links ``(v, n)``.

    A block of ``k + 2`` vectors moves along its residuals, divided by the vertices' degrees, and along its last move
    (LOBPCG). The division keeps hubs from slowing it down. A round is one edge join, and only Gram matrices of the block
    reach the driver. It ends when every ``|Lx - ax|`` is at most ``tol``, so each estimate ``a`` is that close to an
    eigenvalue.
    """
    parts = int(adj.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = adj.select("v", "n").repartition(parts, "n").persist(StorageLevel.MEMORY_AND_DISK)
    deg = materialize(links.groupBy(F.col("v").alias("vid")).agg(F.count(F.lit(1)).cast("double").alias("d")))
    m = min(k + 2, deg.count())
    vid = f"vid {deg.schema['vid'].dataType.simpleString()}"

    def with_image(rows: DataFrame) -> DataFrame:
        """Append the Laplacian's image of the last ``m`` vectors in ``s`` to the images ``a`` of the others."""
        last = rows.select(F.col("vid").alias("n"), F.slice("s", -m, m).alias("w"))
        sums = (links.join(last, "n").groupBy(F.col("v").alias("vid"))
                .agg(F.array(*[F.sum(F.col("w")[j]) for j in range(m)]).alias("sums")))
        image = F.zip_with(F.slice("s", -m, m), "sums", lambda w, near: F.col("d") * w - near)
        return rows.join(sums, "vid").select("vid", "d", "s", F.concat("a", image).alias("a"))

    def products(values: np.ndarray):
        """Gram matrices of the vectors and their images, and squared lengths of the first ``m`` residuals."""
        def run(batches):
            total = 0
            for b in batches:
                if len(b):
                    s, a = np.stack(b["s"]), np.stack(b["a"])
                    off = ((a[:, :m] - s[:, :m] * values) ** 2).sum(0)
                    total = total + np.concatenate([(s.T @ s).ravel(), (s.T @ a).ravel(), off])
            if np.ndim(total):
                yield pd.DataFrame({"g": [total]})
        return run

    def moved(by: np.ndarray, values: np.ndarray):
        """The next block, its last move, and its residuals over the degrees; images of the first two."""
        step = by.copy()
        step[:m] = 0
        both = np.hstack([by, step])

        def run(batches):
            for b in batches:
                if len(b):
                    s, a = np.stack(b["s"]) @ both, np.stack(b["a"]) @ both
                    rest = (a[:, :m] - s[:, :m] * values) / b["d"].to_numpy()[:, None]
                    yield pd.DataFrame({"vid": b["vid"], "d": b["d"], "s": list(np.hstack([s, rest])), "a": list(a)})
        return run

    start = F.array(*[F.randn(seed + j) for j in range(m)])
    state = materialize(deg.select("vid", "d", start.alias("s"), F.array().cast("array<double>").alias("a")))
    old, state = state, materialize(with_image(state))
    release(old)
    release(deg)
    values = np.zeros(m)
    for i in range(max_rounds):
        g = sum(np.array(r["g"]) for r in state.select("s", "a").mapInPandas(products(values), "g array<double>").collect())
        if i and (g[-m:][:k] <= tol ** 2).all():
            links.unpersist()
            return state.select("vid", F.slice("s", 1, k).alias("x"))
        own, mixed = g[:-m].reshape(2, -1, m if not i else 3 * m)
        size = 1 / np.sqrt(np.maximum(np.diag(own), 1e-300))
        lengths, axes = np.linalg.eigh(own * size * size[:, None])
        apart = lengths > 1e-12 * lengths[-1]
        basis = size[:, None] * axes[:, apart] / np.sqrt(lengths[apart])
        inner = basis.T @ mixed @ basis
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values = values[:m]
        new = state.mapInPandas(moved(basis @ turn[:, :m], values), f"{vid}, d double, s array<double>, a array<double>")
        old, state = state, materialize(with_image(new))
        release(old)
    links.unpersist()
    raise NotConverged(f"eigenvectors did not settle in {max_rounds} rounds")
