"""Labelled-vector files and the rules of a tree trained from them."""

import os

from pyspark.sql import functions as F

from tessera.plans.connections import connection_tree_rules
from tessera.sources.vectors import (read_sparse_rows, read_vectors, restore_columns, write_sparse_rows,
                                     write_vectors)


def test_vector_files_keep_the_table(spark, tmp_path):
    rows = [("b'1", 0.1 + 0.2, 5, "x\\y"), ("a", 0.0, -(2 ** 40), "é"), ("a", 1e-300, 0, "é"), ("a", -1.5, 7, " ")]
    df = spark.createDataFrame(rows, "kind string, `a value` double, n bigint, label string")
    layout = write_vectors(df, "label", f"{tmp_path}/v")
    back = restore_columns(read_vectors(spark, f"{tmp_path}/v", layout), layout)
    assert sorted(map(tuple, back.select(df.columns).collect())) == sorted(rows)
    assert all(r.features.numNonzeros() == len(r.features.indices) for r in back.select("features").collect())


def test_every_connection_satisfies_one_rule(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rules = connection_tree_rules(spark, d).collect()
    table = spark.read.parquet(f"{d}/connections.parquet")
    held = [F.expr(r.rule).cast("int") for r in rules]
    recount = table.agg(F.min(sum(held)).alias("least"), F.max(sum(held)).alias("most"), *[F.sum(h) for h in held],
                        *[F.sum(h * (F.col("label") == r.prediction).cast("int")) for h, r in zip(held, rules)]).first()
    assert tuple(recount) == (1, 1, *[r.rows for r in rules], *[r.correct for r in rules])
    tested = sum(r.test_rows for r in rules)
    assert 0.25 < tested / table.count() < 0.35 and sum(r.test_correct for r in rules) >= 0.9 * tested
    assert sorted(r.leaf for r in rules) == list(range(len(rules)))


def test_sparse_rows_survive_their_files(spark, tmp_path):
    schema = "label int, entries array<struct<index:bigint,value:bigint>>"
    rows = [(1, [(2 ** 40, 3), (7, 1)]), (0, []), (0, [(1, 2)])]
    write_sparse_rows(spark.createDataFrame(rows, schema), f"{tmp_path}/s")
    got = [(r.label, [tuple(e) for e in r.entries]) for r in read_sparse_rows(spark, f"{tmp_path}/s").collect()]
    assert sorted(got) == sorted((label, sorted(entries)) for label, entries in rows)
