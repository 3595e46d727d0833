"""Merkle manifest of a table: a hash tree over its rows by which anybody can verify a single row against one root.

The rows of each group are the leaves of a tree in order of their key, and the tops of these trees are the leaves of the
last one. Leaves are dealt into aligned blocks that hash their own subtree. The blocks then exchange tops as in a butterfly
network: in round ``r`` each one meets up to ``FANOUT`` blocks whose numbers differ in digit ``r`` only, and hashes their
common ancestor itself. So every block knows all siblings above it after the last round, and nothing is sent back down.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.iterative import materialize
from tessera.sources.tables import read_table

FANOUT = 8
LEVELS = 3
#: Leaves of a block.
BLOCK = FANOUT ** LEVELS
PATH = "array<struct<left:string,right:string>>"


def row_digest(*values: Column | str) -> Column:
    """SHA-256, as lowercase hex, of all values: ``-`` for null, else the number of UTF-8 bytes, a colon and the value."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(leaf: Column | str, siblings: Column | str) -> Column:
    """The root that a leaf leads to with its siblings, the lowest first."""
    return F.aggregate(siblings, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda h, s: F.sha2(F.concat(s["left"], h, s["right"]), 256))


def _runs(nodes: Column) -> Column:
    """A list of hashes in runs of neighbours."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int")),
                       lambda i: F.slice(nodes, i * FANOUT + 1, F.lit(FANOUT)))


def _run_siblings(run: Column, i: Column) -> Column:
    """What stands beside node ``i`` of a run of hashes, as a path of one step."""
    return F.array(F.struct(F.array_join(F.slice(run, 1, i), "").alias("left"),
                            F.array_join(F.slice(run, i + 2, F.lit(FANOUT)), "").alias("right"))).cast(PATH)


def _number(nodes: DataFrame) -> DataFrame:
    """Add ``place``, from 0 within each tree, and ``size``, the tree's leaves."""
    # the last column parts equal rows, of which any order gives the same tree
    order = ["tree", "order", "hash", "spread"]
    ranged = materialize(nodes.withColumn("spread", F.monotonically_increasing_id()).repartitionByRange(*order)
                         .sortWithinPartitions(*order).drop("order", "spread")
                         .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)))
    parts = ranged.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    parts = parts.select("tree", "part", "first", (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("before"),
                         F.sum("n").over(tree).alias("size"))
    return ranged.join(parts, ["tree", "part"]).select(
        "tree", "hash", "row", (F.col("before") + F.col("at") - F.col("first")).alias("place"), "size")


def _hash_blocks(leaves: DataFrame) -> DataFrame:
    """One row for each block: its leaves with the siblings within the block, and the top of its subtree."""
    blocks = (leaves.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"), "size")
              .agg(F.collect_list(F.struct("place", "hash", "row")).alias("leaves"))
              .withColumn("leaves", F.array_sort("leaves", lambda a, b: (a["place"] - b["place"]).cast("int")))
              .withColumn("level0", F.col("leaves.hash")))
    steps = []
    for k in range(LEVELS):
        # the tree of a single block ends where one node remains
        nodes, goes_on = F.col(f"level{k}"), (F.col("size") > BLOCK) | (F.size(f"level{k}") > 1)
        blocks = blocks.withColumn(f"runs{k}", F.when(goes_on, _runs(nodes))).withColumn(f"level{k + 1}", F.when(
            goes_on, F.transform(f"runs{k}", lambda run: F.sha2(F.array_join(run, ""), 256))).otherwise(nodes))
        steps.append(lambda i, k=k: F.when(F.col(f"runs{k}").isNull(), F.array().cast(PATH)).otherwise(_run_siblings(
            F.get(f"runs{k}", F.floor(i / FANOUT ** (k + 1)).cast("int")),
            F.floor(i / FANOUT ** k).cast("int") % FANOUT)))
    proven = F.transform("leaves", lambda leaf, i: F.struct(leaf["row"].alias("row"), leaf["hash"].alias("hash"),
                                                            F.concat(*[step(i) for step in steps]).alias("path")))
    return blocks.select("tree", "block", F.ceil(F.col("size") / BLOCK).alias("blocks"), proven.alias("leaves"),
                         F.get(f"level{LEVELS}", F.lit(0)).alias("top"))


def _exchange(blocks: DataFrame) -> DataFrame:
    """``(tree, block, top, above)``: the top of the whole tree and the siblings above each block."""
    most = blocks.agg(F.max("blocks")).first()[0] or 1
    nodes = blocks.select("tree", "block", "blocks", "top", F.array().cast(PATH).alias("above"))
    width = 1
    while width < most:
        # the last subtree may have fewer blocks than its neighbours: each then also stands in for missing ones
        own = F.col("block") % width
        present = F.least(F.lit(width), F.col("blocks") - F.col("block") + own)
        sent = nodes.withColumn("own", own).withColumn("slot", F.explode(F.sequence(own, F.lit(width - 1), present)))
        group = Window.partitionBy("tree", F.floor(F.col("block") / (width * FANOUT)), "slot")
        met = sent.withColumn("run", F.array_sort(F.collect_list(F.struct("block", "top")).over(group))["top"])
        i = F.floor(F.col("block") / width).cast("int") % FANOUT
        goes_on = F.col("blocks") > width
        nodes = met.filter("slot = own").select(
            "tree", "block", "blocks", F.when(goes_on, F.sha2(F.array_join("run", ""), 256)).otherwise(F.col("top")).alias("top"),
            F.when(goes_on, F.concat("above", _run_siblings(F.col("run"), i))).otherwise(F.col("above")).alias("above"))
        width *= FANOUT
    return nodes.drop("blocks")


def _prove(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For nodes ``(tree, order, hash, row)``: ``(tree, row, hash, path)`` and ``(tree, top)``."""
    # the blocks are read twice: by the exchange, and to give every leaf its path
    blocks = materialize(_hash_blocks(_number(nodes)).withColumnRenamed("top", "own_top"))
    known = materialize(_exchange(blocks.withColumnRenamed("own_top", "top")))
    leaves = (blocks.join(known, ["tree", "block"]).select("tree", "above", F.explode("leaves").alias("leaf"))
              .select("tree", "leaf.row", "leaf.hash", F.concat("leaf.path", "above").alias("path")))
    return leaves, known.filter("block = 0").select("tree", "top")


def build_manifest(rows: DataFrame, key: str = "doc_id", group: str = "lang", leaf: str = "leaf") -> DataFrame:
    """All columns of ``rows`` with ``subroot``, ``root`` and ``siblings``.

    ``leaf`` holds the digest of each row. Within a group, leaves ascend by key, a null key first, and equal keys by digest;
    every ``FANOUT`` neighbours become the digest of their digests until one is left, the subroot. A group with null is one
    of its own, and stands first when the subroots, in order of their groups, become the root in the same way.
    ``siblings`` holds the ``left`` and ``right`` neighbours at each step from leaf to root, joined. Repeated rows are leaves
    of their own, and an empty table gives no rows. Input columns named as the new ones are replaced.
    """
    rows = rows.drop("subroot", "root", "siblings")
    # within a struct, null groups are equal to each other
    leaves, subroots = _prove(rows.select(F.struct(F.col(group).alias("name")).alias("tree"), F.col(key).alias("order"),
                                          F.col(leaf).alias("hash"), F.struct(*rows.columns).alias("row")))
    tops, root = _prove(subroots.select(F.struct(F.lit(0)).alias("tree"), F.col("tree").alias("order"),
                                        F.col("top").alias("hash"), F.struct("tree").alias("row")))
    tops = tops.join(root, "tree").select(F.col("row.tree").alias("tree"), F.col("hash").alias("subroot"),
                                          F.col("top").alias("root"), F.col("path").alias("last"))
    return leaves.join(tops, "tree").select("row.*", "subroot", "root", F.concat("path", "last").alias("siblings"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of all documents, tried on a copy in which the texts of about a third of them have lost their capitals."""
    docs = read_table(spark, data_dir, "documents")
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    columns = ["doc_id", "source", "lang", "n_chars"]
    rows = docs.select("doc_id", "lang", row_digest(*columns, "text").alias("leaf"),
                       F.when(altered, row_digest(*columns, small)).alias("altered"))
    folded = fold(F.coalesce("altered", "leaf"), "siblings")
    beside = F.transform("siblings", lambda s: F.concat(s["left"], s["right"]))
    return (build_manifest(rows).withColumn("folded_root", folded)
            .select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(beside, ""), 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
