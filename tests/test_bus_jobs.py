"""Alerts and graph merges over made-up bus records, in several runs."""

import datetime as dt
import hashlib
import json
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.operators.iterative import materialize
from tessera.plans import messages
from tessera.plans.messages import device_burst_alerts, link_graph_increment
from tessera.streaming.alerts import HOURS, AlertJob, burst_alerts, read_late_links
from tessera.streaming.graph_store import by_day, create_graph, merge_day, read_graph
from tessera.streaming.jobs import committed_versions, version_path
from tessera.streaming.messages import BUS_SCHEMA

START = dt.datetime(2026, 3, 1)
HOUR = dt.timedelta(hours=1)


def _record(offset, uid, device, event, arrival):
    body = {"id": device, "uid": uid, "lt": event.strftime("%Y-%m-%d %H:%M:%S"), "ip": "10.0.0.1"}
    return ("login", 0, offset, None, json.dumps(body), arrival)


def _made_up_records():
    """In order of arrival: a device that everybody shares, some shared ones, late and early links, redeliveries."""
    rng, rows = random.Random(8), []
    for i in range(400):
        arrival = START + dt.timedelta(minutes=45 * i)
        delay = rng.choice([0, 0, 0, 1, 30, 71.9, 72, 72.1, 90, -0.5, -1, -1.1])
        device = rng.choice(["hot", "hot", "Hot", f"d{i % 9}"])
        rows.append(_record(i, f"2{i % 13:02d}", device, arrival - delay * HOUR, arrival))
    return rows + rows[100:120]


def _alerts_by_hand(rows, least):
    windows = defaultdict(list)
    for _, _, _, _, payload, arrival in {r[2]: r for r in rows}.values():
        body = json.loads(payload)
        event = dt.datetime.fromisoformat(body["lt"])
        if -HOUR <= arrival - event <= 72 * HOUR:
            first = event.replace(minute=0, second=0) - 23 * HOUR
            for k in range(24):
                windows[body["id"], first + k * HOUR].append(body["uid"])
    return sorted((d, s, s + 24 * HOUR, len(set(u)), len(u)) for (d, s), u in windows.items() if len(set(u)) >= least)


@pytest.mark.parametrize("runs", [[400], [130, 260, 400]])
def test_alerts_do_not_depend_on_runs(spark, tmp_path, runs):
    rows, bus, root, at = _made_up_records(), f"{tmp_path}/risk_messages.parquet", f"{tmp_path}/job", 0
    for upto in runs:
        part = rows[at:upto] if upto < 400 else rows[at:]
        random.Random(1).shuffle(part)  # within a run, files may hold any order
        spark.createDataFrame(part, BUS_SCHEMA).repartition(2).write.mode("append").parquet(bus)
        got = sorted(tuple(r) for r in device_burst_alerts(spark, str(tmp_path), root, 4).collect())
        assert got == _alerts_by_hand(rows[:upto] if upto < 400 else rows, 4) != []
        at = upto
    assert sorted(tuple(r) for r in device_burst_alerts(spark, str(tmp_path), root, 4).collect()) == got
    job = AlertJob(root)
    late = {(r.attr_value, r.recv_ts) for r in read_late_links(spark, job).collect()}
    gaps = {r[2]: (r[5] - dt.datetime.fromisoformat(json.loads(r[4])["lt"])) / HOUR for r in rows}
    assert len(late) == sum(not -1 <= round(g, 6) <= 72 for g in gaps.values())
    last = committed_versions(spark, job.folder("open"))[-1]
    kept = spark.read.schema(HOURS).parquet(version_path(job.folder("open"), last))
    assert kept.agg(F.min("hour")).first()[0] > rows[399][5] - 97 * HOUR


def test_graph_takes_days_in_any_order_and_twice(spark, tmp_path):
    time = lambda day, s: dt.datetime(2026, 3, day, 1, 0, s)
    schema = "src bigint, dst bigint, weight double, edge_ts timestamp_ntz, source string, type_pair string, day string"
    old = [(1, 2, 5.0, time(1, 0), "login", "11-18", None)] * 2 + [(1, 2, None, time(2, 0), "reg", "11-18", "x")]
    new = [(1, 2, 0.0, time(1, 0), "login", "11-18", "2026-03-01"), (1, 3, 0.0, time(1, 0), "login", "11-18", "2026-03-01"),
           (1, 2, 0.0, time(3, 0), "reg", "11-18", "2026-03-03"), (1, 2, 0.0, time(2, 1), "reg", "11-18", "2026-03-02")]
    results = []
    for i, days in enumerate([[1, 2, 3], [3, 1, 2, 1, 3]]):
        path = f"{tmp_path}/graph{i}"
        create_graph(spark.createDataFrame(old, schema), path)
        for d in days:
            merge_day(path, spark.createDataFrame(new, schema), dt.date(2026, 3, d))
        results.append(sorted(map(tuple, read_graph(spark, path).collect()), key=str))
    assert results[0] == results[1] == sorted({*old, *new[1:]}, key=str)


def test_links_become_rows_of_the_graph(spark, tmp_path):
    arrival = START + HOUR
    rows = [_record(0, "7", "dev", START, arrival), _record(1, "7", "dev", START, arrival), _record(2, "x7", "dev", START, arrival),
            _record(3, "9" * 18, "dev", START, arrival)]
    spark.createDataFrame(rows, BUS_SCHEMA).write.parquet(f"{tmp_path}/risk_messages.parquet")
    spark.createDataFrame([(175, 17, " dev "), (174, 17, "dev"), (181, 17, "10.0.0.1")], "vid bigint, vtype int, value_text string"
                          ).write.parquet(f"{tmp_path}/entities.parquet")
    spark.createDataFrame([], "src bigint, dst bigint, weight double, edge_ts timestamp, source string, type_pair string, day string"
                          ).write.parquet(f"{tmp_path}/identity_edges.parquet")
    got = link_graph_increment(spark, str(tmp_path), f"{tmp_path}/job").collect()
    by_text = int.from_bytes(hashlib.md5(b"10.0.0.1").digest()[:8], "little", signed=True)
    assert sorted((r.src, r.dst, r.weight, r.type_pair, r.day) for r in got) == [
        (117, d, 0.0, t, "2026-03-01") for d, t in sorted([(174, "11-17"), (by_text, "11-18")])]
    assert spark.read.parquet(os.path.join(tmp_path, "job", "rejected_links")).select("account").distinct().count() == 2


def test_delays_are_worked_out_before_records_travel(spark, data_dir, monkeypatch):
    written = []
    monkeypatch.setattr(messages, "materialize", lambda df: written.append(df.columns) or materialize(df))
    assert messages.message_delay_report(spark, data_dir).count() > 3
    assert written == [["topic", "event_day", "delay"]]


def test_a_days_merge_reads_no_other_day(spark, tmp_path):
    times = [dt.datetime(2026, 3, d, 5) for d in (2, 1, 2)]
    rows = spark.createDataFrame([(i, 7, t) for i, t in enumerate(times)], "src long, dst long, edge_ts timestamp")
    days = list(by_day(rows, str(tmp_path / "days")))
    assert [(d.day, sorted(r.src for r in links.collect())) for d, links in days] == [(1, [1]), (2, [0, 2])]
    plan = days[0][1]._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_day" in plan


def test_windows_are_listed_after_counting(spark):
    hours = spark.createDataFrame([("d", a, START + h * HOUR, 2, None) for a in "ab" for h in (0, 0, 5, 40)], HOURS)
    alerts = burst_alerts(hours, 2)
    assert {(r.accounts, r.links) for r in alerts.collect()} == {(2, 8), (2, 12), (2, 4)}
    assert alerts.count() == 24 + 5 + 24
    plan = alerts._jdf.queryExecution().analyzed().toString()
    assert plan.index("explode(sequence(") < plan.index("Aggregate")
