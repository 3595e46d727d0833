"""Restartable Structured Streaming jobs over the message bus.

Layout of one job folder (all under a shared location):
    links/day=YYYY-MM-DD/source=login|reg|trade/   appended link files (exactly once, via the file sink log)
    rejects/                                       unreadable records (exactly once)
    ledger/v=<batch id>/                           consumption progress after each micro-batch
    checkpoints/{links,rejects,ledger}/            offsets and de-duplication state per query

Each output has its own query and checkpoint, so each is exactly-once on its own; a stop at any point and a
restart with the same folders resumes where the checkpoint left off.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.streaming.messages import BUS_SCHEMA, LINK_COLUMNS, RECORD_KEY, all_links, decode, login_links, \
    order_links, register_links, rejects

# Optional bound on how long a redelivered record can trail the original. With a bound, de-duplication state
# expires, but records arriving later than the watermark are dropped, so the default keeps every key (exact,
# state kept on disk by RocksDB).
REDELIVERY_HORIZON: str | None = None
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Files that the links of one day and source may take in a micro-batch; several, so that a busy day is no single task.
FILES_PER_DAY = 8

EXTRACTORS = {"login": login_links, "register": register_links, "order": order_links}


@dataclass
class BusSource:
    """Where bus records come from.

    ``kind='files'``: Parquet files with the bus schema under ``path`` (matching ``glob``). A micro-batch takes whole
    files up to ``max_bytes_per_trigger``, or ``max_files_per_trigger`` of them where that is given. Every micro-batch
    costs the same jobs and state commits, so a bound by size keeps many small files cheap. ``kind='kafka'``: topics on ``servers``, starting from the earliest
    offsets when no checkpoint exists, at most ``max_offsets_per_trigger`` records per micro-batch (needs the Kafka
    connector on the classpath).
    """
    path: str | None = None
    glob: str | None = None
    kind: str = "files"
    max_files_per_trigger: int | None = None
    max_bytes_per_trigger: int = 512 << 20
    servers: str | None = None
    topics: tuple[str, ...] = ("login", "register", "order")
    max_offsets_per_trigger: int | None = None


def read_bus(spark: SparkSession, source: BusSource) -> DataFrame:
    """Streaming DataFrame of bus records with the declared bus schema."""
    if source.kind == "kafka":
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", source.servers)
                  .option("subscribe", ",".join(source.topics)).option("startingOffsets", "earliest")
                  .option("failOnDataLoss", "false"))
        if source.max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", source.max_offsets_per_trigger)
        k = reader.load()
        return k.select("topic", F.col("partition").alias("kpartition"), F.col("offset").alias("koffset"),
                        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("payload"),
                        F.col("timestamp").alias("recv_ts"))
    reader = spark.readStream.format("parquet").schema(BUS_SCHEMA)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", source.max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", source.max_bytes_per_trigger)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    return reader.load(source.path)


def deduplicated(records: DataFrame, horizon: str | None = REDELIVERY_HORIZON) -> DataFrame:
    """One row per record key (topic, kpartition, koffset), however often it was delivered.

    In a stream the seen keys are operator state saved with the checkpoint, so a restart never re-emits a key.
    ``horizon`` bounds that state by a watermark on ``recv_ts`` when redeliveries are known to arrive within it.
    """
    if records.isStreaming and horizon:
        return records.withWatermark("recv_ts", horizon).dropDuplicatesWithinWatermark(RECORD_KEY)
    return records.dropDuplicates(RECORD_KEY)


def _ledger_writer(ledger_dir: str):
    """foreachBatch function that folds one micro-batch into the offset ledger (idempotent per batch id)."""

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = (batch.groupBy("topic", "kpartition")
                .agg(F.min("koffset").alias("min_offset"), F.max("koffset").alias("max_offset"),
                     F.count_distinct("koffset").alias("records")))
        previous = _ledger_versions(spark, ledger_dir, below=batch_id)
        if previous is not None:
            part = (spark.read.parquet(previous).unionByName(part).groupBy("topic", "kpartition")
                    .agg(F.min("min_offset").alias("min_offset"), F.max("max_offset").alias("max_offset"),
                         F.sum("records").alias("records")))
        part.write.mode("overwrite").parquet(version_path(ledger_dir, batch_id))

    return update


def committed_versions(spark: SparkSession, folder: str) -> list[int]:
    """The numbers of all completely written folders ``v=<number>``, in order."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    return sorted(int(st.getPath().getName()[2:]) for st in fs.listStatus(path)
                  if st.getPath().getName().startswith("v=")
                  and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))


def version_path(folder: str, version: int) -> str:
    return os.path.join(folder, f"v={version:012d}")


def _ledger_versions(spark: SparkSession, ledger_dir: str, below: int | None = None) -> str | None:
    versions = [v for v in committed_versions(spark, ledger_dir) if below is None or v < below]
    return version_path(ledger_dir, versions[-1]) if versions else None


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Latest ledger: per (topic, kpartition) the smallest offset, the next offset to read and the records seen."""
    latest = _ledger_versions(spark, ledger_dir)
    schema = "topic string, kpartition int, min_offset bigint, next_offset bigint, records bigint"
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(latest).select("topic", "kpartition", "min_offset",
                                             (F.col("max_offset") + 1).alias("next_offset"), "records")


@dataclass
class LinkJob:
    """Folders of one link job."""
    root: str

    @property
    def links(self) -> str:
        return os.path.join(self.root, "links")

    @property
    def rejects(self) -> str:
        return os.path.join(self.root, "rejects")

    @property
    def ledger(self) -> str:
        return os.path.join(self.root, "ledger")

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.root, "checkpoints", name)


def keep_state_on_disk(spark: SparkSession) -> None:
    """Keep de-duplication state in RocksDB instead of executor memory, unless a provider was chosen."""
    if "HDFSBackedStateStoreProvider" in spark.conf.get("spark.sql.streaming.stateStore.providerClass"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def run_link_stream(spark: SparkSession, source: BusSource, job: LinkJob, topics: tuple[str, ...] = ("login", "register", "order"),
                    with_ledger: bool = True, available_now: bool = True, processing_time: str | None = None):
    """Start (or resume) the link, reject and ledger queries; with ``available_now`` run until the source is
    drained and return, otherwise return the running queries."""
    keep_state_on_disk(spark)
    records = read_bus(spark, source).filter(F.col("topic").isin(*topics))
    # each topic is filtered before its keys are remembered, so no key is kept once for every topic
    links = reduce(DataFrame.unionByName,
                   [EXTRACTORS[t](decode(deduplicated(records.filter(F.col("topic") == t)))) for t in topics])
    # a day's links go to a few files of each micro-batch, not to one from every task
    links = (links.select(*LINK_COLUMNS).withColumn("day", F.to_date("event_time"))
             .repartition("day", "source", F.pmod(F.xxhash64("account", "attr_value", "event_time"), F.lit(FILES_PER_DAY))))
    trig = {"availableNow": True} if available_now else {"processingTime": processing_time or "30 seconds"}
    queries = [
        (links.writeStream.format("parquet").partitionBy("day", "source").outputMode("append")
         .option("path", job.links).option("checkpointLocation", job.checkpoint("links")).trigger(**trig).start()),
        (deduplicated(rejects(decode(records))).writeStream.format("parquet").outputMode("append").option("path", job.rejects)
         .option("checkpointLocation", job.checkpoint("rejects")).trigger(**trig).start()),
    ]
    if with_ledger:
        queries.append(deduplicated(records.select(*RECORD_KEY, "recv_ts")).writeStream.foreachBatch(_ledger_writer(job.ledger))
                       .option("checkpointLocation", job.checkpoint("ledger")).trigger(**trig).start())
    if available_now:
        for q in queries:
            q.awaitTermination()
    return queries


def read_links(spark: SparkSession, job: LinkJob) -> DataFrame:
    """The written links (partition columns folded back into the link schema); no rows when none were written."""
    links = all_links(decode(spark.createDataFrame([], BUS_SCHEMA))).select(*LINK_COLUMNS)
    return (spark.read.schema(links.withColumn("day", F.to_date("event_time")).schema).option("basePath", job.links)
            .parquet(job.links).select(*LINK_COLUMNS))
