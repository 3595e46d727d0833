"""Near-duplicate vectors by cosine, compared in tiles over PCA-ordered dimensions.

Vectors are turned so that the leading dimensions carry most of the variation. Unit vectors with cosine ``t`` lie at most
``sqrt(2 - 2 t)`` apart, in each dimension too, so a grid over the first two dimensions tells which vectors have to meet.
Within a tile, products are summed from the leading dimensions on. The norms of what is left bound the rest of a product,
and a pair is dropped as soon as its cosine cannot reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.simhash import merge_links
from tessera.operators.iterative import connected_components, materialize
from tessera.sources.tables import read_table

SAMPLE = 10_000
TILE = 2_000
STEPS = 4
SLACK = 1e-9


def principal_axes(sample: np.ndarray, size: int) -> np.ndarray:
    """Orthonormal axes in columns, those with the largest variation first."""
    if not len(sample):
        return np.eye(size)
    return np.linalg.eigh(np.cov(sample, rowvar=False, bias=True).reshape(size, size))[1][:, ::-1]


def close_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all pairs of unit vectors with cosine ``least`` or more."""
    p, q = a @ axes, b @ axes
    cuts = [p.shape[1] * i // STEPS for i in range(STEPS + 1)]
    rest = [[np.sqrt(np.maximum(0, (x[:, c:] ** 2).sum(1))) for c in cuts] for x in (p, q)]
    product = p[:, :cuts[1]] @ q[:, :cuts[1]].T
    i, j = np.nonzero(product + np.outer(rest[0][1], rest[1][1]) >= least - SLACK)
    product = product[i, j]
    for k in range(1, STEPS):
        own = slice(cuts[k], cuts[k + 1])
        product = product + np.einsum("ij,ij->i", p[i, own], q[j, own])
        live = product + rest[0][k + 1][i] * rest[1][k + 1][j] >= least - SLACK
        i, j, product = i[live], j[live], product[live]
    # the threshold itself is judged on the vectors as they came
    live = np.einsum("ij,ij->i", a[i], b[j]) >= least
    return i[live], j[live]


def _compare(axes: np.ndarray, least: float):
    """Over rows sorted by tile, homes first: ``(src, dst, null)`` spans each set of linked vectors, and
    ``(src, null, links)`` counts the vectors linked to a home."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tile, homes, ids, links = None, np.zeros((0, len(axes))), np.zeros(0, np.int64), np.zeros(0, np.int64)
        counted = lambda: pd.DataFrame({"src": ids, "dst": None, "links": links})
        for b in batches:
            for own, rows in b.groupby("tile", sort=False):
                if own != tile:
                    yield counted()
                    tile, homes, ids, links = own, homes[:0], ids[:0], links[:0]
                vectors, rep, n = np.stack(rows["unit"].to_numpy()), rows["rep"].to_numpy(), rows["n"].to_numpy()
                home = rows["home"].to_numpy()
                homes, ids = np.concatenate([homes, vectors[home]]), np.concatenate([ids, rep[home]])
                links = np.concatenate([links, np.full(home.sum(), -1)])  # each home also meets itself
                vectors, rep, n = vectors[~home], rep[~home], n[~home]
                if not len(rep) or not len(ids):
                    continue
                for at in range(0, len(rep), TILE):
                    part = slice(at, at + TILE)
                    i, j = close_pairs(homes, vectors[part], axes, least)
                    np.add.at(links, i, n[part][j])
                    label = np.arange(len(ids) + len(rep[part]))
                    merge_links(label, i, j + len(ids))
                    names = np.concatenate([ids, rep[part]])
                    apart = names != names[label]
                    yield pd.DataFrame({"src": names[apart], "dst": names[label[apart]], "links": None})
        yield counted()

    return run


def link_vectors(vectors: DataFrame, least: float = 0.93, key: str = "vec_id", group: str = "label",
                 vector: str = "embedding") -> DataFrame:
    """``(<key>, n_links, component_id, kept)`` for every row.

    Two rows link when their groups are equal and not null and their cosine, in double precision, is ``least`` (over 0)
    or more. Vectors that are null, empty, zero, or hold a null or non-finite component link with nothing. Shorter
    vectors count as filled up with zeros. ``key`` is a unique long. Equal vectors of a group are compared once. The axes
    come from at most ``SAMPLE`` vectors, which bears on speed and not on results.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).alias("id"), F.col(group).alias("group"), F.col(vector).cast("array<double>").alias("v"))
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scale = F.array_max(F.transform("v", F.abs))
    usable = rows.filter(F.col("group").isNotNull() & (F.size("v") > 0) & sound).filter(scale > 0)
    size = usable.agg(F.max(F.size("v"))).first()[0] or 1
    distinct = usable.groupBy("group", "v").agg(F.min("id").alias("rep"), F.count("*").alias("n"))

    def unit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x = np.zeros((len(b), size))
            for i, v in enumerate(b["v"]):
                x[i, :len(v)] = v / np.abs(v).max()
            x /= np.sqrt((x ** 2).sum(1, keepdims=True))
            yield b[["group", "rep", "n"]].assign(unit=list(x))

    kind = vectors.schema[group].dataType.simpleString()
    units = materialize(distinct.mapInPandas(unit, f"group {kind}, rep long, n long, unit array<double>"))
    sample = units.orderBy(F.xxhash64("rep")).limit(SAMPLE).select("unit").toPandas()["unit"]
    axes = principal_axes(np.stack(sample) if len(sample) else np.zeros((0, size)), size)

    reach = float(np.sqrt(2 - 2 * least)) + SLACK
    axis = lambda k: F.aggregate(F.zip_with("unit", F.array(*map(F.lit, axes[:, k].tolist())), lambda a, b: a * b),
                                 F.lit(0.0), lambda s, x: s + x)
    two = [0, min(1, size - 1)]
    placed = units.select("*", *[axis(k).alias(f"x{i}") for i, k in enumerate(two)])
    cell = lambda x: F.floor(x / reach)
    homes = placed.withColumn("cell", F.array(cell(F.col("x0")), cell(F.col("x1"))))
    parts = homes.groupBy("group", "cell").agg(F.ceil(F.count("*") / TILE).alias("parts"))
    near = lambda x: F.array_distinct(F.array(cell(x - reach), cell(x), cell(x + reach)))
    visits = (placed.withColumn("c0", F.explode(near(F.col("x0")))).withColumn("c1", F.explode(near(F.col("x1"))))
              .withColumn("cell", F.array("c0", "c1")))
    tile = F.xxhash64("group", "cell", "part").alias("tile")
    at_home = homes.join(parts, ["group", "cell"]).withColumn("part", F.pmod(F.xxhash64("rep"), F.col("parts")))
    visiting = visits.join(parts, ["group", "cell"]).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"),
                                                                                         F.col("parts") - 1)))
    dealt = (at_home.select(tile, F.lit(True).alias("home"), "rep", "n", "unit")
             .unionByName(visiting.select(tile, F.lit(False).alias("home"), "rep", "n", "unit")))
    found = materialize(dealt.repartition("tile").sortWithinPartitions("tile", F.desc("home"))
                        .mapInPandas(_compare(axes, least), "src long, dst long, links long"))
    classes = connected_components(found.filter("dst is not null").select("src", "dst").distinct())
    known = (found.filter("links is not null").select(F.col("src").alias("rep"), "links")
             .join(classes.select(F.col("vid").alias("rep"), "component"), "rep", "left"))
    members = usable.join(distinct.select("group", "v", "rep"), ["group", "v"]).select("id", "rep").join(known, "rep")
    return (rows.select("id").join(members, "id", "left")
            .select(F.col("id").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "rep", "id").alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors among those with equal labels, at a cosine of 0.93 or more."""
    return link_vectors(read_table(spark, data_dir, "embeddings"), least=0.93)
