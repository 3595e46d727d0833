"""Writers: text lines, keyed JSON messages and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_lines(df: DataFrame, line_col: str, path: str) -> None:
    """One text line per row, one file per partition."""
    df.select(F.col(line_col).alias("value")).write.mode("errorifexists").text(path)


def publish_messages(df: DataFrame, key_col: str, destination: str, transport: str = "files",
                     topic: str | None = None, servers: str | None = None) -> DataFrame:
    """Publish each row as a keyed JSON message.

    ``transport='kafka'`` writes ``(key, value)`` records to ``topic`` (needs the Kafka connector on the
    classpath; the producer acknowledges with all in-sync replicas). ``transport='files'`` writes the same
    records as JSON lines under ``destination`` so the job runs without a broker. Returns the message rows.
    """
    msgs = df.select(F.col(key_col).cast("string").alias("key"), F.to_json(F.struct(*df.columns)).alias("value"))
    if transport == "kafka":
        (msgs.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
         .option("kafka.acks", "all").save())
    else:
        msgs.write.mode("errorifexists").json(destination)
    return msgs


def overwrite_table(spark: SparkSession, df: DataFrame, name: str, location: str) -> DataFrame:
    """Create the catalog table once (if absent) and replace its contents with ``df`` by column position."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet LOCATION '{location}'")
    view = f"_staged_{name.replace('.', '_')}"
    df.createOrReplaceTempView(view)
    spark.sql(f"INSERT OVERWRITE TABLE {name} SELECT * FROM {view}")
    spark.catalog.dropTempView(view)
    return spark.table(name)
