import numpy as np
import pytest

from tessera.llm.whitening import fit_axes, identity_error, leading_components, whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, whitened string"


@pytest.mark.parametrize("kind", ["random", "repeated eigenvalues", "diagonal", "low rank", "one", "zero"])
def test_components_equal_numpy(kind):
    rng = np.random.default_rng(3)
    size = 1 if kind == "one" else 24
    turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
    values = {"repeated eigenvalues": np.repeat([9.0, 9.0 - 1e-9, 4, 1], 6), "low rank": np.arange(size) % 12 == 11,
              "zero": np.zeros(size)}.get(kind, rng.random(size) * 1e5)
    matrix = np.diag(values) if kind == "diagonal" else (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_components(matrix, 8)
    want = np.linalg.eigvalsh(matrix)[::-1][:8]
    assert len(found) == {"low rank": 2, "one": 1, "zero": 0}.get(kind, 8)
    assert np.allclose(found, want[:len(found)], rtol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-11 * max(1, np.abs(matrix).sum()))


def test_equals_numpy_on_odd_rows(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12))).astype(np.float32)
    rows = [(i % 390 or None, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(1, None, "x"), (2, [None] * 12, "x"), (3, [float("nan")] * 12, "x"), (4, [float("inf")] * 12, "x"), (5, [], "x"),
             (6, [1.0], "x"), (7, [-9e8] + [0.0] * 11, "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    full = np.vstack([vectors, np.zeros((3, 12))]).astype(float)
    full[401, 0], full[402, 0] = 1.0, -9e8
    x = np.floor(full * 1024).astype(np.int64).astype(object) + 100000
    n, sums = len(x), x.sum(0)
    y = (x - sums / n).astype(float)
    values, axes = np.linalg.eigh(y.T @ y / n)
    learnt = fit_axes(table, k=5)
    got = whiten(table, learnt)
    assert got.columns == ["vec_id", "whitened", "deviation"] and got.count() == n
    assert sorted(int(r.deviation) for r in got.collect()) == sorted(((n * x - sums) ** 2).sum(1))
    assert np.allclose(learnt.variances, values[::-1][:5], rtol=1e-6)
    assert identity_error(got, 5) < 1e-4
    ordinary = table.filter("vec_id > 7")
    few = [v for i, v in enumerate(vectors) if i % 390 > 7]
    whole = np.floor(np.array(few, float) * 1024)
    values, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    want = np.abs((whole - whole.mean(0)) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3]))
    got = np.abs([r.whitened for r in whiten(ordinary, fit_axes(ordinary, k=3)).collect()])
    assert np.allclose(np.sort(got, 0), np.sort(want, 0), atol=1e-8)


def test_tables_without_variance(spark, tmp_path):
    for i, rows in enumerate([[], [(1, None, "x")], [(1, [1.0, 2.0], "x")] * 3, [(1, [], "x")]]):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/{i}/embeddings.parquet")
        assert whitened_embeddings(spark, f"{tmp_path}/{i}").count() == 0
