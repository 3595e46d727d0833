"""Models over network connections."""

from pyspark.ml.clustering import KMeans

from tessera.plans import connections


def test_cached_vectors_are_spread(spark, data_dir, monkeypatch):
    """However few files hold the table, no task caches most of its vectors, nor the vectors they are made from."""
    fitted, fit = [], KMeans.fit
    monkeypatch.setattr(KMeans, "fit", lambda self, x: fitted.append((x.columns, x.rdd.getNumPartitions())) or fit(self, x))
    rows = connections.connection_anomalies(spark, data_dir, k=5, rank=10)
    assert 0 < rows.count() < 10
    (columns, parts), = fitted
    assert parts == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert [c for c in columns if c not in rows.columns] == ["features"]
