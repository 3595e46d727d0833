import numpy as np
import pytest

from tessera.operators import iterative
from tessera.operators.iterative import NotConverged, laplacian_eigenvectors


def test_smallest_eigenvectors_of_groups_beside_a_hub(spark):
    links = {(12 * g + i, 12 * g + j) for g in range(4) for i in range(12) for j in range(i)}
    links |= {(12 * g, 12 * g + 13) for g in range(3)} | {(48, i) for i in range(49, 89)} | {(48, 5)}
    links |= {(b, a) for a, b in links}
    matrix = np.zeros((89, 89))
    for a, b in links:
        matrix[a, b] = -1
        matrix[a, a] += 1
    adj = spark.createDataFrame(sorted(links), "v long, n long").persist()
    x = np.array([r.x for r in sorted(laplacian_eigenvectors(adj, 3).collect())])
    assert np.allclose(x.T @ x, np.eye(3), atol=1e-6)
    assert np.allclose(np.diag(x.T @ matrix @ x), np.linalg.eigvalsh(matrix)[:3], atol=1e-3)
    with pytest.raises(NotConverged):
        laplacian_eigenvectors(adj, 3, max_rounds=1)


def test_a_large_hub_does_not_slow_the_eigenvectors_down(spark, monkeypatch):
    written, write = [], iterative.materialize
    monkeypatch.setattr(iterative, "materialize", lambda rows: written.append(len(written)) or write(rows))
    links = {(0, i) for i in range(1, 1500)} | {(i, i + 1) for i in range(1500, 1515)} | {(1, 1500)}
    links |= {(i, i + 7) for i in range(1, 600)}
    adj = spark.createDataFrame(sorted(links | {(b, a) for a, b in links}), "v long, n long")
    matrix = np.zeros((1516, 1516))
    for a, b in links:
        matrix[[a, b], [b, a]] = -1
        matrix[[a, b], [a, b]] += 1
    x = np.array([r.x for r in sorted(laplacian_eigenvectors(adj, 3).collect())])
    assert np.allclose(np.diag(x.T @ matrix @ x), np.linalg.eigvalsh(matrix)[:3], atol=1e-3)
    assert len(written) < 100
