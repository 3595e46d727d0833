"""Helpers to compare a Spark result with a DuckDB result of the same SQL-stated job."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["risk_messages", "identity_edges", "entities", "accounts", "transfers", "passengers", "plays",
          "artist_lines", "alias_lines", "ratings", "connections", "events", "documents", "embeddings", "labels"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0 or math.isinf(v):
            return v
        # compare to ``digits`` significant digits (sums in another order differ in the last bits)
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of(records, digits=6):
    out = [tuple(_norm(v, digits) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, digits=6):
    return rows_of([tuple(r) for r in df.collect()], digits)


def duck_rows(con, sql, digits=6):
    return rows_of(con.execute(sql).fetchall(), digits)


def assert_same(df, con, sql, digits=6, allow_empty=False):
    cols = df.columns
    got = spark_rows(df, digits)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    want = rows_of(rel.fetchall(), digits)
    assert names == cols, f"columns differ: {names} vs {cols}"
    if not allow_empty:
        assert want, "SQL result is unexpectedly empty"
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    bad = [(a, b) for a, b in zip(got, want) if a != b]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
