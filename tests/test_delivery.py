import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.aggregates import register_streaks
from tessera.operators.iterative import nearest_labelled
from tessera.plans import identity
from tessera.sources.writers import FolderWriter, deliver


class Fails(FolderWriter):
    """Stops every task after its file is complete."""

    def write(self, batches):
        super().write(batches)
        raise RuntimeError("stopped for the test")


def test_rows_arrive_once(spark):
    folder = os.path.join(tempfile.mkdtemp(), "out")
    rows = spark.range(1000, numPartitions=7).select("id", F.create_map(F.lit(1), "id").alias("m"))
    deliver(rows, FolderWriter(folder))
    assert sorted(r.id for r in spark.read.parquet(folder).collect()) == list(range(1000))
    assert os.listdir(os.path.dirname(folder)) == ["out"]
    with pytest.raises(Exception, match="FileExistsError"):
        deliver(rows, FolderWriter(folder))
    assert spark.read.parquet(folder).count() == 1000 and os.listdir(os.path.dirname(folder)) == ["out"]
    deliver(rows.limit(0), FolderWriter(folder + "-empty"))
    assert spark.read.schema(rows.schema).parquet(folder + "-empty").count() == 0


def test_failed_run_leaves_nothing(spark):
    writer = Fails(os.path.join(tempfile.mkdtemp(), "out"))
    with pytest.raises(Exception, match="stopped for the test"):
        deliver(spark.range(100, numPartitions=2), writer)
    assert not os.listdir(os.path.dirname(writer.folder))


def test_files_of_repeated_tasks_are_dropped():
    import pyarrow as pa
    import pyarrow.parquet as pq

    folder = os.path.join(tempfile.mkdtemp(), "out")
    writer = FolderWriter(folder)
    batch = pa.RecordBatch.from_pydict({"id": [1, 2]})
    writer.write(iter([batch]))  # an attempt whose message was lost
    writer.commit([writer.write(iter([batch])), writer.write(iter([])), None])
    assert pq.read_table(folder).num_rows == 2


def test_streaks_by_name(spark):
    register_streaks(spark)
    days = ["2026-01-09", "2026-01-01", "2026-01-06", None, "2026-01-02", "2026-01-05", "2026-01-05"]
    spark.createDataFrame([(d,) for d in days], "d string").selectExpr("timestamp(d || ' 23:30:00.5') AS t", "date(d) AS d") \
        .createOrReplaceTempView("made_up_days")
    for column in ("t", "d"):
        run = spark.sql(f"SELECT activity_streak({column}) AS run FROM made_up_days").first().run
        assert (run.active_days, run.longest_streak, str(run.streak_start)) == (5, 2, "2026-01-01")
    run = spark.sql("SELECT activity_streak(d) AS run FROM made_up_days WHERE d IS NULL").first().run
    assert (run.active_days, run.longest_streak, run.streak_start) == (0, 0, None)


def _spread(pairs, marked):
    near = {}
    for a, b in pairs:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    out = {v: {} for v in near}
    for start, label in marked:
        seen, front, far = {start}, {start}, 0
        while front:
            for v in front:
                out[v][label] = min(far, out[v].get(label, far))
            front = {n for v in front for n in near[v]} - seen
            seen |= front
            far += 1
    return out


def test_blocked_distances(spark, data_dir):
    links = [(r.src, r.dst) for r in spark.read.parquet(f"{data_dir}/identity_edges.parquet").distinct().collect()]
    ends = {v for pair in links for v in pair}
    blocked = {(r.vid, int(str(r.vid)[:2])) for r in spark.read.parquet(f"{data_dir}/entities.parquet").collect()
               if r.status == "blocked" and r.vid in ends}
    got = {r.vid: r.nearest for r in identity.blocked_identity_distances(spark, data_dir).collect()}
    assert blocked and got == _spread(links, blocked)


def test_labels_along_a_chain(spark):
    links = [(i, i + 1) for i in range(9)] + [(3, 3), (20, 21)]
    marked = [(0, 5), (9, 5), (4, 6)]
    found = nearest_labelled(spark.createDataFrame(links, "src long, dst long"),
                             spark.createDataFrame(marked, "vid long, label int")).collect()
    assert {r.vid: r.nearest for r in found} == {v: m for v, m in _spread(links, marked).items() if m}


def test_cluster_pieces(spark, data_dir):
    links = {(r.src, r.dst) for r in spark.read.parquet(f"{data_dir}/identity_edges.parquet").collect()}
    known = {r.vid for r in spark.read.parquet(f"{data_dir}/entities.parquet").collect()}
    left = {(a, b) for a, b in links if a in known and b in known}

    def smallest(vertices, pairs):
        top = {v: v for v in vertices}
        def find(v):
            while top[v] != v:
                top[v] = v = top[top[v]]
            return v
        for a, b in pairs:
            a, b = find(a), find(b)
            top[max(a, b)] = min(a, b)
        return {v: find(v) for v in vertices}

    ends = {v for pair in links for v in pair}
    whole, pieces = smallest(ends, links), smallest(ends & known, left)
    want = {}
    for v, piece in pieces.items():
        row = want.setdefault(piece, [whole[v], 0, 0, 0])
        row[1] += 1
        row[2] += str(v).startswith("11")
    for a, _ in left:
        want[pieces[a]][3] += 1
    got = {r.piece: list(r)[1:] for r in identity.identity_cluster_breakup(spark, data_dir).collect()}
    assert got == want
