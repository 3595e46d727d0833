"""The stored identity graph, and the merge of newly streamed links into it, one event day at a time.

The table is partitioned by the day of ``edge_ts``. A link can only equal another one of the same day, so a merge reads and
extends a single partition, and nothing is rewritten. Merging a day again finds all its links in place and adds none.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.identity import stable_id
from tessera.operators.relational import strip

IDENTITY = ["src", "dst", "edge_ts", "source", "type_pair"]
PARTITION = "event_day"
SCHEMA = ("src bigint, dst bigint, weight double, edge_ts timestamp_ntz, source string, type_pair string, day string, "
          f"{PARTITION} date")


def create_graph(edges: DataFrame, path: str) -> None:
    """Store the links known so far, equal rows once."""
    (edges.distinct().withColumn(PARTITION, F.to_date("edge_ts")).repartition(PARTITION)
     .write.partitionBy(PARTITION).parquet(path))


def read_graph(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path).drop(PARTITION)


def graph_rows(links: DataFrame, entities: DataFrame) -> DataFrame:
    """Streamed links as rows of the graph, each once; ``src`` is NULL where the account is no 64-bit number.

    An attribute is the smallest entity of its type with this text, trimmed, or else gets an id from the text itself.
    """
    known = (entities.select(F.col("vtype").alias("attr_type"), strip("value_text").alias("attr_value"), "vid")
             .filter("attr_value is not null").groupBy("attr_type", "attr_value").agg(F.min("vid").alias("vid")))
    number = F.when(F.col("account").rlike(r"\A[0-9]+\z"), F.col("account").try_cast("bigint"))
    return (links.distinct().join(known, ["attr_type", "attr_value"], "left")
            .select("account", number.alias("src"), F.coalesce("vid", stable_id("attr_value")).alias("dst"),
                    F.lit(0.0).alias("weight"), F.col("event_time").alias("edge_ts"), "source",
                    F.concat(F.lit("11-"), F.col("attr_type").cast("string")).alias("type_pair"),
                    F.date_format("event_time", "yyyy-MM-dd").alias("day")).distinct())


def by_day(rows: DataFrame, path: str) -> Iterator[tuple[datetime.date, DataFrame]]:
    """Each event day and its rows, from files that are kept by day under ``path``: a day's merge reads no other day."""
    (rows.withColumn(PARTITION, F.to_date("edge_ts")).repartition(PARTITION, F.pmod(F.xxhash64("src", "dst"), F.lit(8)))
     .write.partitionBy(PARTITION).parquet(path))
    stored = rows.sparkSession.read.schema(f"{rows.schema.toDDL()}, {PARTITION} date").parquet(path)
    for day, in sorted(stored.select(PARTITION).distinct().collect()):
        yield day, stored.filter(F.col(PARTITION) == F.lit(day)).drop(PARTITION)


def merge_day(path: str, rows: DataFrame, day: datetime.date) -> None:
    """Add those rows of one event day that the stored graph at ``path`` doesn't hold yet."""
    stored = rows.sparkSession.read.schema(SCHEMA).parquet(path)
    known = stored.filter(F.col(PARTITION) == F.lit(day))
    new = rows.filter(F.to_date("edge_ts") == F.lit(day)).select(
        [F.col(f.name).cast(f.dataType) for f in stored.drop(PARTITION).schema])
    (new.join(known.select(IDENTITY), IDENTITY, "left_anti").withColumn(PARTITION, F.lit(day))
     .write.partitionBy(PARTITION).mode("append").parquet(path))
