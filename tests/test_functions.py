"""Column functions and statistical operators on fixed inputs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.identity import fingerprint, parse_local_timestamp, restore_phone, stable_id
from tessera.functions.text import honorific
from tessera.operators import evaluation as EV
from tessera.operators import stats as ST
from tessera.functions.times import event_day, event_time
from tessera.operators.iterative import materialize
from tessera.operators.relational import global_row_number, likely_partners


def test_restore_phone(spark):
    # made-up numbers for the test
    df = spark.createDataFrame([("5558253695100000",), ("13800001111",), ("",), (None,), ("555abc0000",)], "m string")
    got = [r[0] for r in df.select(restore_phone("m", 4242)).collect()]
    assert got == ["55512340000", "13800001111", None, None, "555abc0000"]


def test_restore_phone_of_any_length(spark):
    # made-up numbers: middles of 2 to 40 bytes, hidden as the job does it, and values that were never hidden
    key = 7171
    middles = ["12", "123456789", "1234-5678 ext. 90", "9" * 40, "é" * 9]
    hidden = ["138" + str(int.from_bytes(m.encode(), "big") ^ key) + "0000" for m in middles]
    plain = ["8613812345678", "138abc-def0000", "138" + "7" * 500 + "0000"]
    df = spark.createDataFrame([(h,) for h in hidden + plain], "m string")
    got = [r[0] for r in df.select(restore_phone("m", key)).collect()]
    assert got[:5] == ["138" + m + "0000" for m in middles]
    for text, value in zip(plain, got[5:]):
        middle = text[3:-4]
        number = (int(middle) ^ key) if middle.isdigit() else None
        data = number.to_bytes((number.bit_length() + 7) // 8, "big") if number is not None else b"\xff"
        try:
            assert value == text[:3] + data.decode() + text[-4:]
        except UnicodeDecodeError:
            assert value is None


def test_local_timestamps(spark):
    df = spark.createDataFrame([("20-10月-16 03.25.15.000000 下午",), ("01-1月-20 12.00.00.000000 上午",),
                                ("01-1月-20 12.30.00.000000 下午",), ("garbage",)], "t string")
    got = [str(r[0]) for r in df.select(parse_local_timestamp("t")).collect()]
    assert got == ["2016-10-20 15:25:15", "2020-01-01 00:00:00", "2020-01-01 12:30:00", "None"]


def test_fingerprint_and_stable_id(spark):
    import hashlib
    import struct
    df = spark.createDataFrame([("abc",), ("",), (None,)], "t string")
    rows = df.select(fingerprint("t"), stable_id("t")).collect()
    assert rows[0][0] == hashlib.md5(b"abc").hexdigest().upper() and rows[1][0] == "" and rows[2][0] == ""
    assert rows[0][1] == struct.unpack("<q", hashlib.md5(b"abc").digest()[:8])[0]


def test_titles(spark):
    df = spark.createDataFrame([("Doe, Mlle. Ann",), ("Roe, the Countess. of X",), ("NoComma Mr. X",), ("Poe, Mr. Ed",)], "n string")
    assert [r[0] for r in df.select(honorific("n")).collect()] == ["Miss", "Rare", None, "Mr"]


def test_correlations(spark):
    df = spark.createDataFrame(list(zip([170.0, 150.0, 210.0, 180.0, 160.0], [180.0, 165.0, 190.0, 168.0, 172.0])), "x double, y double")
    r = ST.correlations(df, "x", "y").first()
    assert r.pearson == pytest.approx(0.817176, abs=1e-6) and r.spearman == pytest.approx(0.7)


def test_chi2(spark):
    df = spark.createDataFrame([(c,) for c, n in zip("abcde", range(1, 6)) for _ in range(n)], "k string")
    r = ST.chi2_goodness_of_fit(df, "k").first()
    assert (round(r.statistic, 6), r.dof, round(r.p_value, 6)) == (3.333333, 4, 0.503668)
    cells = [("r0", 0, 1), ("r0", 1, 2), ("r1", 0, 3), ("r1", 1, 4), ("r2", 0, 5), ("r2", 1, 6)]
    rows = [(a, b) for a, b, n in cells for _ in range(n)]
    r = ST.chi2_independence(spark.createDataFrame(rows, "a string, b int"), "a", "b").first()
    assert (round(r.statistic, 6), r.dof, round(r.p_value, 6)) == (0.141414, 2, 0.931735)


def test_global_row_number(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"))
    got = global_row_number(df, ["k"]).collect()
    assert sorted((r.k, r.row_number) for r in got) == [(k, k + 1) for k in range(5000)]


def test_global_row_number_with_other_columns(spark):
    """More rows than a sample of the bounds holds, and columns that only one of two readers needs."""
    df = spark.range(0, 300000, 1, 8).select(F.xxhash64("id").alias("k"), "id", F.lit("x").alias("rest"))
    got = materialize(global_row_number(df, ["k"]))
    assert got.agg(F.count_distinct("row_number"), F.max("row_number")).first() == (300000, 300000)


def test_percentiles_where_one_day_holds_most_rows(spark):
    rng = np.random.default_rng(2)
    days = {"hot": 6000, "cold": 7, None: 1, "pair": 2}
    rows = [(d, float(rng.integers(50)), "x") for d, n in days.items() for _ in range(n)] + [("empty", None, "x")]
    df = spark.createDataFrame(rows, "day string, v double, name string")
    got = ST.exact_percentiles(df, ["day"], "v", {"p50": 0.5, "p99": 0.99})
    assert {r.day: (r.p50, pytest.approx(r.p99)) for r in got.collect()} == {
        d: tuple(np.percentile([v for k, v, _ in rows if k == d], [50, 99])) for d in days}


def test_event_times(spark):
    texts = {" 2026-03-01 10:00:00 ": "2026-03-01 10:00:00", "2026-03-01 10:00:00.25": "2026-03-01 10:00:00.250000",
             "2026-03-01T10:00:00+08:00": "2026-03-01 10:00:00", "2026-03-01T10:00:00.5Z": "2026-03-01 10:00:00.500000",
             "2026/3/1": None, "2026-02-30 10:00:00": None, "2026-03-01": None, "2026-03-01T10:00:00": None, "": None, "x": None}
    df = spark.createDataFrame([(t,) for t in [*texts, None]], "t string")
    got = {r.t: (r.at and str(r.at), r.day and str(r.day)) for r in df.select(
        "t", event_time(F.col("t")).alias("at"), event_day(F.col("t")).alias("day")).collect()}
    assert got == {None: (None, None)} | {t: (at, at and at[:10] or ("2026-03-01" if t == "2026/3/1" else None))
                                          for t, at in texts.items()}


def test_binary_curves_and_auc(spark):
    rows = [(0.9, 1), (0.8, 1), (0.8, 0), (0.3, 0), (0.1, 1)]
    df = spark.createDataFrame(rows, "score double, label int")
    c = {r.threshold: r for r in EV.binary_curves(df).collect()}
    assert c[0.8].tp == 2 and c[0.8].fp == 1 and c[0.1].recall == 1.0
    auc = EV.binary_auc(EV.binary_curves(df)).first()
    # brute force ROC area: share of (positive, negative) pairs ordered correctly, ties half
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert auc.roc_auc == pytest.approx(want)


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (4.0, 3.0)], "prediction double, label double")
    m = EV.regression_metrics(df).first()
    assert m.mse == pytest.approx((1 + 0 + 1) / 3) and m.rmse == pytest.approx(math.sqrt(2 / 3))


def test_rows_without_a_partner_are_left_out_before_a_join(spark):
    rows = spark.range(200_000).selectExpr("if(id = 7, null, id) AS id", "id AS n")
    others = spark.range(0, 200_000, 10).selectExpr("id")
    kept = likely_partners(rows, others, "id", 20_000)
    assert kept.columns == rows.columns
    assert kept.join(others, "id").count() == 20_000
    assert kept.count() < 20_000 + 0.12 * 180_000
    assert likely_partners(rows, others.limit(0), "id", 0).count() == 0
