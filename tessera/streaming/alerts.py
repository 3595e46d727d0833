"""Devices that many accounts share within a day, as a restartable stream over the message bus.

A link counts if its record arrived within ``LATEST`` of the event; all others go to the late output. Links are kept as
counts for each device, account and hour, and a sliding window is the sum of its 24 hours. Layout of a job folder:
    checkpoint/     offsets and keys of the records seen
    hours/v=<n>/    counts of micro-batch n
    late/v=<n>/     late links of micro-batch n
    open/v=<n>/     counts that open windows still need, once a run has settled everything up to micro-batch n
    closed/v=<n>/   alerts of the windows that closed with it

Runs take records in order of arrival; within a run any order of files will do, since windows close only after it.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.streaming.jobs import (BusSource, committed_versions, deduplicated, keep_state_on_disk, read_bus,
                                    version_path)
from tessera.streaming.messages import decode, login_links, register_links

DEVICE = 17
#: A window is this many hours long.
SPAN = 24
LATEST, EARLIEST = "72 hours", "1 hour"
HOURS = "device string, account string, hour timestamp, links bigint, recv_ts timestamp"
ALERTS = "device string, window_start timestamp, window_end timestamp, accounts bigint, links bigint"


@dataclass
class AlertJob:
    """Folder of one alert job, and how many accounts make an alert."""
    root: str
    min_accounts: int = 5

    def folder(self, name: str) -> str:
        return os.path.join(self.root, name)


def _read(spark: SparkSession, folder: str, versions: list[int], schema: str) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[version_path(folder, v) for v in versions])


def burst_alerts(hours: DataFrame, min_accounts: int) -> DataFrame:
    """Every device and window of ``SPAN`` hours with links of at least ``min_accounts`` different accounts.

    An hour's counts are not copied to its ``SPAN`` windows: they say with which window an account and its links enter and
    leave, and running sums over a device's hours give the rest. A device that all accounts share has no more hours.
    """
    busy = (hours.select("device", "account").distinct().groupBy("device").count()
            .filter(F.col("count") >= min_accounts).select("device"))
    hour = F.expr("INTERVAL 1 HOUR")
    first, end = F.col("hour") - F.expr(f"INTERVAL {SPAN - 1} HOURS"), F.col("hour") + hour
    # windows that the account's hour before reaches have the account already
    new = F.greatest(first, F.lag(end).over(Window.partitionBy("device", "account").orderBy("hour")))
    step = lambda at, accounts, links: F.struct(at.alias("at"), F.lit(accounts).alias("accounts"), links.alias("links"))
    steps = hours.join(busy, "device", "left_semi").select("device", "links", first.alias("first"), new.alias("new"), end.alias("end"))
    steps = steps.select("device", F.inline(F.array(
        step(F.col("first"), 0, F.col("links")), step(F.col("new"), 1, F.lit(0).cast("long")), step(F.col("end"), -1, -F.col("links")))))
    by_hour = Window.partitionBy("device").orderBy("at")
    so_far = by_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = (steps.groupBy("device", "at").agg(F.sum("accounts").alias("accounts"), F.sum("links").alias("links"))
             .select("device", "at", F.lead("at").over(by_hour).alias("next"), F.sum("accounts").over(so_far).alias("accounts"),
                     F.sum("links").over(so_far).alias("links")).filter(F.col("accounts") >= max(1, min_accounts)))
    return (spans.select("device", F.explode(F.sequence("at", F.col("next") - hour, hour)).alias("window_start"), "accounts", "links")
            .select("device", "window_start", (F.col("window_start") + F.expr(f"INTERVAL {SPAN} HOURS")).alias("window_end"),
                    "accounts", "links"))


def _count_links(job: AlertJob):
    """foreachBatch function that writes a micro-batch's late links and hourly counts; a repeated batch replaces itself."""
    def update(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        timely = F.col("event_time").between(F.col("recv_ts") - F.expr(f"INTERVAL {LATEST}"),
                                             F.col("recv_ts") + F.expr(f"INTERVAL {EARLIEST}"))
        batch.filter(~timely).write.mode("overwrite").parquet(version_path(job.folder("late"), batch_id))
        (batch.filter(timely).groupBy(F.col("attr_value").alias("device"), "account", F.date_trunc("hour", "event_time").alias("hour"))
         .agg(F.count("*").alias("links"), F.max("recv_ts").alias("recv_ts"))
         .write.mode("overwrite").parquet(version_path(job.folder("hours"), batch_id)))
        batch.unpersist()

    return update


def _open_hours(spark: SparkSession, job: AlertJob) -> tuple[DataFrame, list[int], DataFrame]:
    """All counts that matter still, the micro-batches not settled yet, and the counts as last settled."""
    settled = committed_versions(spark, job.folder("open"))[-1:]
    new = [v for v in committed_versions(spark, job.folder("hours")) if not settled or v > settled[0]]
    old = _read(spark, job.folder("open"), settled, HOURS)
    hours = (old.unionByName(_read(spark, job.folder("hours"), new, HOURS)).groupBy("device", "account", "hour")
             .agg(F.sum("links").alias("links"), F.max("recv_ts").alias("recv_ts")))
    return hours, new, old


def _closed_at(hours: DataFrame):
    """The latest end of a window that no timely link can reach any more; NULL without counts."""
    return hours.agg((F.max("recv_ts") - F.expr(f"INTERVAL {LATEST}")).alias("t")).first()["t"]


def settle(spark: SparkSession, job: AlertJob) -> None:
    """Write the alerts of windows that have closed, and drop the counts that only they needed."""
    hours, new, old = _open_hours(spark, job)
    if not new:
        return
    before, now = _closed_at(old), _closed_at(hours)
    alerts = burst_alerts(hours, job.min_accounts)
    closed = alerts.filter(F.col("window_end") <= F.lit(now)) if now else alerts.limit(0)
    if before:
        closed = closed.filter(F.col("window_end") > F.lit(before))
    closed.write.mode("overwrite").parquet(version_path(job.folder("closed"), new[-1]))
    kept = hours.filter(F.col("hour") > F.lit(now) - F.expr(f"INTERVAL {SPAN} HOURS")) if now else hours
    # written last: alerts only count once this folder is complete
    kept.write.mode("overwrite").parquet(version_path(job.folder("open"), new[-1]))


def run_alert_stream(spark: SparkSession, source: BusSource, job: AlertJob) -> None:
    """Take all new records, then settle. After a stop at any point, another run goes on without loss or repeats."""
    keep_state_on_disk(spark)
    decoded = decode(deduplicated(read_bus(spark, source).filter(F.col("topic").isin("login", "register"))))
    links = login_links(decoded, ("recv_ts",)).unionByName(register_links(decoded, ("recv_ts",)))
    (links.filter(F.col("attr_type") == DEVICE).writeStream.foreachBatch(_count_links(job))
     .option("checkpointLocation", job.folder("checkpoint")).trigger(availableNow=True).start().awaitTermination())
    settle(spark, job)


def read_alerts(spark: SparkSession, job: AlertJob) -> DataFrame:
    """All alerts so far: of closed windows, and of open ones as they stand."""
    hours, _, old = _open_hours(spark, job)
    current, before = burst_alerts(hours, job.min_accounts), _closed_at(old)
    if before:
        current = current.filter(F.col("window_end") > F.lit(before))
    closed = _read(spark, job.folder("closed"), committed_versions(spark, job.folder("open")), ALERTS)
    return closed.unionByName(current)


def read_late_links(spark: SparkSession, job: AlertJob) -> DataFrame:
    """Links that count nowhere, since they arrived too late or before their time."""
    schema = "account string, event_time timestamp, attr_value string, attr_type int, source string, recv_ts timestamp"
    return _read(spark, job.folder("late"), committed_versions(spark, job.folder("late")), schema)
