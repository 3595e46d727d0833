"""Stream jobs: hand-made messages, and a stopped-and-restarted stream equal to the batch result."""

import os
import tempfile

from pyspark.sql import functions as F

from tessera.streaming.jobs import (FILES_PER_DAY, BusSource, LinkJob, committed_versions, deduplicated, read_ledger,
                                    read_links, run_link_stream)
from tessera.streaming.messages import BUS_SCHEMA, LINK_COLUMNS, all_links, decode, order_links, rejects

# made-up bus records for the test (ids, phones and addresses are invented)
LOGIN = '{"id":"DEV1","uid":" 200000000001 ","ph":"13800000000","lt":"2026-03-01 10:00:00","ip":"10.0.0.1","un":"Ann","fromType":"app"}'
WRAPPED = '"{\\"id\\":\\"DEV2\\",\\"uid\\":\\"200000000002\\",\\"ph\\":null,\\"lt\\":\\"2026-03-02 11:00:00\\",\\"ip\\":\\"10.0.0.2\\",\\"un\\":\\"  \\"}"'
REGISTER = '{"id":"DEV3","uid":"200000000003","ph":"13900000000","rt":"2026-03-03 12:00:00.250","ip":"10.0.0.3","un":"Bo","eml":"BO@EXAMPLE.TEST ","fromType":"web"}'
ORDER = ('{"profileId":200000000004,"creationDate":"2026-03-04T09:30:00+08:00","orderInfo":{"submittedIpAddress":"10.0.0.4, 10.0.0.5"},'
         '"shippingGroups":[{"shippingGroupAddress":{"cityCode":"11","stateCode":"22","countyCode":"33","townCode":"44",'
         '"mobileNumber":"13812345678","address":"No. 1 Test Road"}}]}')
BAD_ORDER = '{"profileId":200000000005,"creationDate":"2026/3/4","orderInfo":{"submittedIpAddress":"10.0.0.6"},"shippingGroups":[]}'
BROKEN = '{"id":"DEV9","uid":"2000'


def _records(spark):
    import datetime as dt
    t = dt.datetime(2026, 3, 5)
    rows = [("login", 0, 0, None, LOGIN, t), ("login", 0, 0, None, LOGIN, t), ("login", 0, 1, None, WRAPPED, t),
            ("register", 0, 0, None, REGISTER, t), ("order", 0, 0, None, ORDER, t), ("order", 0, 1, None, BAD_ORDER, t),
            ("login", 1, 0, None, BROKEN, t), ("login", 1, 1, None, "", t), ("login", 1, 2, None, None, t)]
    return spark.createDataFrame(rows, BUS_SCHEMA)


def test_links_from_hand_made_records(spark):
    d = decode(deduplicated(_records(spark)))
    got = sorted((r.account, r.attr_value, r.attr_type, r.source) for r in all_links(d).collect())
    want = sorted([
        ("11200000000001", "10.0.0.1", 18, "login"), ("11200000000001", "13800000000", 12, "login"),
        ("11200000000001", "Ann", 14, "login"), ("11200000000001", "DEV1", 17, "login"),
        ("11200000000002", "10.0.0.2", 18, "login"), ("11200000000002", "DEV2", 17, "login"),
        ("11200000000003", "10.0.0.3", 18, "reg"), ("11200000000003", "13900000000", 12, "reg"),
        ("11200000000003", "Bo", 14, "reg"), ("11200000000003", "BO@EXAMPLE.TEST", 13, "reg"),
        ("11200000000003", "DEV3", 17, "reg"),
        ("11200000000004", "10.0.0.4", 18, "trade"), ("11200000000004", "11223344", 15, "trade"),
        ("11200000000004", "13812345678", 12, "trade"), ("11200000000004", "No. 1 Test Road", 16, "trade")])
    assert got == want
    times = {r.source: str(r.event_time) for r in all_links(d).collect()}
    assert times["reg"] == "2026-03-03 12:00:00.250000" and times["trade"] == "2026-03-04 09:30:00"
    assert sorted(r.koffset for r in rejects(d).collect()) == [0, 1, 2]


def test_restarted_stream_equals_batch(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "risk_messages.parquet"))
    src = tempfile.mkdtemp(prefix="bus-")
    # the table split into three files by partition number, the third holding a redelivered copy of the first
    parts = [raw.filter(F.col("kpartition") % 3 == i) for i in range(3)]
    parts[2] = parts[2].unionByName(parts[0].limit(20))
    job = LinkJob(tempfile.mkdtemp(prefix="job-"))
    source = BusSource(path=src, glob="*.parquet", max_files_per_trigger=1)
    for i, p in enumerate(parts):
        p.coalesce(1).write.parquet(os.path.join(src, f"_stage{i}"))
        staged = [f for f in os.listdir(os.path.join(src, f"_stage{i}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(src, f"_stage{i}", staged), os.path.join(src, f"part{i}.parquet"))
        run_link_stream(spark, source, job)  # each run resumes from the checkpoint
    got = sorted(tuple(r) for r in read_links(spark, job).collect())
    want = sorted(tuple(r) for r in all_links(decode(deduplicated(raw))).select(*LINK_COLUMNS).collect())
    assert got == want and got
    ledger = {(r.topic, r.kpartition): r for r in read_ledger(spark, job.ledger).collect()}
    truth = raw.groupBy("topic", "kpartition").agg(F.countDistinct("koffset").alias("n"), F.max("koffset").alias("m")).collect()
    assert {(r.topic, r.kpartition): (r.n, r.m + 1) for r in truth} == {k: (v.records, v.next_offset) for k, v in ledger.items()}


def test_bus_table_as_file_or_folder(spark, tmp_path):
    from tessera.plans.messages import login_identity_links, message_offset_ledger

    records = _records(spark)
    folder, single, quiet = (str(tmp_path / n) for n in ("folder", "single", "quiet"))
    records.repartition(3).write.parquet(f"{folder}/risk_messages.parquet")
    os.makedirs(single)
    records.toPandas().to_parquet(f"{single}/risk_messages.parquet", coerce_timestamps="us")
    records.filter("topic = 'order'").write.parquet(f"{quiet}/risk_messages.parquet")
    links = lambda d: sorted(map(str, login_identity_links(spark, d).collect()))
    assert links(folder) == links(single) != []
    assert links(quiet) == []
    assert message_offset_ledger(spark, folder).agg(F.sum("records")).first()[0] == 8
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_small_files_share_a_micro_batch(spark, tmp_path):
    """Micro-batches are bounded by size, and a day's links take a few files, however many files and tasks there are."""
    bus = f"{tmp_path}/bus"
    _records(spark).repartition(7, "kpartition", "koffset", "topic").write.parquet(bus)
    parts = len([f for f in os.listdir(bus) if f.endswith(".parquet")])
    for name, source, batches in (("all", BusSource(path=bus), 1), ("each", BusSource(path=bus, max_bytes_per_trigger=1), parts)):
        job = LinkJob(f"{tmp_path}/{name}")
        run_link_stream(spark, source, job)
        # the last version may come from a batch without records, which only settles state
        assert batches <= len(committed_versions(spark, job.ledger)) <= batches + 1 and parts > 2
        assert read_links(spark, job).count() == 15
        assert read_ledger(spark, job.ledger).agg(F.sum("records")).first()[0] == 8


def test_busy_day_takes_a_bounded_number_of_files(spark, tmp_path):
    # made-up logins of one day
    body = F.concat(F.lit('{"uid":"7'), "id", F.lit('","lt":"2026-03-01 10:00:00","ip":"10.0.0.1"}'))
    spark.range(400).select(
        F.lit("login").alias("topic"), F.lit(0).alias("kpartition"), F.col("id").alias("koffset"), F.lit(None).cast("string").alias("msg_key"),
        body.alias("payload"), F.lit("2026-03-01").cast("timestamp").alias("recv_ts")).write.parquet(f"{tmp_path}/bus")
    job, parts = LinkJob(f"{tmp_path}/job"), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(2 * FILES_PER_DAY))
    try:
        run_link_stream(spark, BusSource(path=f"{tmp_path}/bus"), job, ("login",), with_ledger=False)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    links = read_links(spark, job)
    assert links.count() == 400 and 1 < len(links.inputFiles()) <= FILES_PER_DAY


def test_payloads_are_parsed_once(spark):
    """The whole payload and a text in it are each parsed in one place of the plan, for all fields and filters."""
    plan = order_links(decode(_records(spark)))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parse_json") + plan.count("parseJson") == 2


def test_keys_are_remembered_once(spark, tmp_path):
    """Each record is in the state of one topic's links, and only unreadable ones are in that of the rejects."""
    _records(spark).write.parquet(f"{tmp_path}/bus")
    links, unread, _ = run_link_stream(spark, BusSource(path=f"{tmp_path}/bus"), LinkJob(f"{tmp_path}/job"))
    kept = [max(sum(s["numRowsTotal"] for s in p["stateOperators"]) for p in q.recentProgress) for q in (links, unread)]
    assert kept == [8, 3]
