"""Jobs over the message bus (``risk_messages``): link extraction streams, the reject quarantine, the offset
ledger and per-account identifier sets."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.times import event_day, event_time
from tessera.operators.stats import exact_percentiles
from tessera.operators.iterative import materialize
from tessera.session import job_dir
from tessera.sources.tables import read_table, table_path
from tessera.streaming.alerts import AlertJob, read_alerts, run_alert_stream
from tessera.streaming.graph_store import by_day, create_graph, graph_rows, merge_day, read_graph
from tessera.streaming.jobs import BusSource, LinkJob, deduplicated, read_ledger, read_links, run_link_stream
from tessera.streaming.messages import RECORD_KEY, decode, identifier_sets, once, rejects

BUS_TABLE = "risk_messages"


def bus_files(data_dir: str, max_files_per_trigger: int | None = None) -> BusSource:
    """The bus table of a data folder, one file or a folder of files, as a stream source."""
    # as a pattern with one match, since a stream's plain path must be a folder
    path = table_path(data_dir, BUS_TABLE)
    return BusSource(path=f"{path[:-1]}[{path[-1]}]", max_files_per_trigger=max_files_per_trigger)


def _stream_links(spark: SparkSession, data_dir: str, topics: tuple[str, ...], name: str) -> DataFrame:
    job = LinkJob(job_dir(spark, name))
    run_link_stream(spark, bus_files(data_dir), job, topics=topics, with_ledger=False)
    return read_links(spark, job)


def login_identity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream login messages into account-attribute links, written by event day and source."""
    return _stream_links(spark, data_dir, ("login",), "login_links")


def register_identity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream registration messages into account-attribute links, written by event day and source."""
    return _stream_links(spark, data_dir, ("register",), "register_links")


def order_identity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order messages into account-attribute links (IP, address codes, restored phone, address)."""
    return _stream_links(spark, data_dir, ("order",), "order_links")


def identity_link_stream(spark: SparkSession, data_dir: str, job_root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """One restartable stream over all topics; returns every link written so far under ``job_root``.

    Calling it again with the same ``job_root`` resumes from the checkpoints: nothing is read twice.
    """
    job = LinkJob(job_root or job_dir(spark, "identity_link_stream"))
    run_link_stream(spark, bus_files(data_dir, max_files_per_trigger), job)
    return read_links(spark, job)


def message_offset_ledger(spark: SparkSession, data_dir: str, job_root: str | None = None) -> DataFrame:
    """Consumption progress per topic and partition, updated after every micro-batch of the link stream."""
    job = LinkJob(job_root or job_dir(spark, "offset_ledger"))
    run_link_stream(spark, bus_files(data_dir), job)
    return read_ledger(spark, job.ledger)


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bus records whose payload is not a readable JSON object (or a JSON string holding one)."""
    return rejects(decode(deduplicated(read_table(spark, data_dir, BUS_TABLE))))


def account_identifier_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, the distinct devices, phones and IPs it used in login and registration messages."""
    return identifier_sets(decode(deduplicated(read_table(spark, data_dir, BUS_TABLE))))


#: Field with the event time, for each topic.
TIME_FIELDS = {"login": "lt", "register": "rt", "order": "creationDate"}


def message_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and event day: distinct records, those with a time of day, and how many seconds they arrived late.

    Records with an unreadable payload or event time count under the NULL day. Bare dates have a day but no delay.
    Payloads are read once and where they lie: only days and delays travel.
    """
    records = decode(read_table(spark, data_dir, BUS_TABLE).filter(F.col("topic").isin(*TIME_FIELDS)))
    text = F.lit(None).cast("string")
    for topic, field in TIME_FIELDS.items():
        text = F.when(F.col("topic") == topic, F.try_variant_get("_obj", f"$.{field}", "string")).otherwise(text)
    late = F.unix_micros(F.col("recv_ts").cast("timestamp")) - F.unix_micros(event_time(F.col("_text")))
    times = materialize(deduplicated(records.select("*", once(text).alias("_text")).select(
        *RECORD_KEY, event_day(F.col("_text")).alias("event_day"), (late / 1e6).alias("delay"))).drop("kpartition", "koffset"))
    report = times.groupBy("topic", "event_day").agg(F.count("*").alias("records"), F.count("delay").alias("timed"),
                                                     F.max("delay").alias("max_delay"))
    delays = exact_percentiles(times, ["topic", "event_day"], "delay", {"median_delay": 0.5, "p99_delay": 0.99})
    # a record with a delay has a day, so the NULL day never needs a partner
    return report.join(delays, ["topic", "event_day"], "left").select(
        "topic", "event_day", "records", "timed", "median_delay", "p99_delay", "max_delay")


#: Topic, arrival and readable JSON object of each distinct record.
READABLE_SQL = """
SELECT topic, recv_ts, CASE
    WHEN NOT coalesce(json_valid(payload), false) THEN NULL
    WHEN json_type(payload) = 'OBJECT' THEN payload
    WHEN json_type(payload) = 'VARCHAR' AND json_valid(payload ->> '$') AND json_type(payload ->> '$') = 'OBJECT'
    THEN payload ->> '$' END AS obj
FROM (SELECT DISTINCT topic, kpartition, koffset, payload, recv_ts FROM risk_messages
      WHERE topic IN ('login', 'register', 'order'))
"""
MESSAGE_DELAY_REPORT_SQL = rf"""
WITH readable AS ({READABLE_SQL}),
texts AS (
    SELECT topic, recv_ts, trim(CASE topic WHEN 'login' THEN obj ->> '$.lt' WHEN 'register' THEN obj ->> '$.rt'
                                ELSE obj ->> '$.creationDate' END) AS t
    FROM readable),
times AS (
    SELECT topic, recv_ts, t, CASE
        WHEN regexp_full_match(t, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?') THEN try_cast(t AS timestamp)
        WHEN regexp_full_match(t, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?(Z|[+-]\d{{2}}:?\d{{2}})')
        THEN try_cast(regexp_replace(replace(t, 'T', ' '), '(Z|[+-]\d{{2}}:?\d{{2}})$', '') AS timestamp) END AS clock
    FROM texts),
delays AS (
    SELECT topic, coalesce(clock::date, try_strptime(t, '%Y/%m/%d')::date) AS event_day,
           (epoch_us(recv_ts::timestamp) - epoch_us(clock)) / 1e6 AS delay
    FROM times)
SELECT topic, event_day, count(*) AS records, count(delay) AS timed, quantile_cont(delay, 0.5) AS median_delay,
       quantile_cont(delay, 0.99) AS p99_delay, max(delay) AS max_delay
FROM delays GROUP BY topic, event_day
"""


def device_burst_alerts(spark: SparkSession, data_dir: str, job_root: str | None = None, min_accounts: int = 5) -> DataFrame:
    """Devices linked to at least ``min_accounts`` accounts within 24 hours, for windows that start at every full hour.

    Calling it again with the same ``job_root`` takes only what has arrived since.
    """
    job = AlertJob(job_root or job_dir(spark, "device_burst_alerts"), min_accounts)
    run_alert_stream(spark, bus_files(data_dir, max_files_per_trigger=16), job)
    return read_alerts(spark, job)


DEVICE_BURST_ALERTS_SQL = rf"""
WITH readable AS ({READABLE_SQL}),
fields AS (
    SELECT recv_ts, regexp_replace(obj ->> '$.uid', '^\s+|\s+$', '', 'g') AS uid,
           regexp_replace(obj ->> '$.id', '^\s+|\s+$', '', 'g') AS device,
           CASE topic WHEN 'login' THEN try_strptime(obj ->> '$.lt', '%Y-%m-%d %H:%M:%S')
                      ELSE try_strptime(obj ->> '$.rt', '%Y-%m-%d %H:%M:%S.%g') END AS event_ts
    FROM readable WHERE topic IN ('login', 'register')),
links AS (
    SELECT * FROM fields WHERE uid <> '' AND device <> ''
    AND event_ts BETWEEN recv_ts::timestamp - INTERVAL 72 HOUR AND recv_ts::timestamp + INTERVAL 1 HOUR),
spread AS (
    SELECT device, uid, unnest(generate_series(date_trunc('hour', event_ts) - INTERVAL 23 HOUR,
                                               date_trunc('hour', event_ts), INTERVAL 1 HOUR)) AS window_start
    FROM links)
SELECT device, window_start, window_start + INTERVAL 24 HOUR AS window_end, count(DISTINCT uid) AS accounts, count(*) AS links
FROM spread GROUP BY device, window_start HAVING count(DISTINCT uid) >= 5
"""


def link_graph_increment(spark: SparkSession, data_dir: str, job_root: str | None = None) -> DataFrame:
    """The stored identity graph after the links of all messages were merged into it, event day by event day.

    Links whose account is no 64-bit number go to the folder ``rejected_links`` of the job.
    """
    root = job_root or job_dir(spark, "link_graph_increment")
    graph = os.path.join(root, "graph")
    create_graph(read_table(spark, data_dir, "identity_edges"), graph)
    links = identity_link_stream(spark, data_dir, os.path.join(root, "stream"))
    rows = materialize(graph_rows(links, read_table(spark, data_dir, "entities")))
    rows.filter("src is null").select("account", "dst", "edge_ts", "source").write.parquet(os.path.join(root, "rejected_links"))
    for day, links in by_day(rows.filter("src is not null").drop("account"), os.path.join(root, "new_links")):
        merge_day(graph, links, day)
    return read_graph(spark, graph)
