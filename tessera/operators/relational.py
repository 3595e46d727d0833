"""Relational operators that Spark has no single call for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.iterative import materialize

# Regular expression for surrounding white space (Java's \s class: space, tab, line breaks, form feed).
_EDGE_SPACE = r"^\s+|\s+$"


def strip(col: Column | str) -> Column:
    """Trim surrounding white space of any kind (``trim`` only removes spaces)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` (a total order), numbered 1..k.

    Planned as TakeOrderedAndProject (per-partition top-k, then a k-row merge); the numbering window only
    ever sees k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_row_number(df: DataFrame, order: list[str], out: str = "row_number") -> DataFrame:
    """Number all rows 1..n under a total order ``order`` without moving every row into one task.

    Rows are range-partitioned, sorted within partitions and written, so that both readers below see the same
    partitions: their bounds come from a sample that differs from one evaluation to the next. A row's number is its
    position inside its partition plus the row count of all earlier partitions. Only one count per partition reaches a
    (broadcast) offset table, whose size is bounded by the partition count.
    """
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
                         .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # the offset table has one row per partition, so the window and the broadcast are bounded
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_off"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(out, F.col("_off") + F.col("_pos") + F.lit(1))
            .drop("_mid", "_part", "_pos", "_off"))


def cogroup_lists(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
                  left_out: str, right_out: str) -> DataFrame:
    """Per key found on either side, both value lists (sorted, repeats kept); an absent side gives []."""
    l = left.groupBy(key).agg(F.array_sort(F.collect_list(left_value)).alias(left_out))
    r = right.groupBy(key).agg(F.array_sort(F.collect_list(right_value)).alias(right_out))
    empty_l = F.array().cast(l.schema[left_out].dataType)
    empty_r = F.array().cast(r.schema[right_out].dataType)
    return (l.join(r, key, "full")
            .select(key, F.coalesce(left_out, empty_l).alias(left_out), F.coalesce(right_out, empty_r).alias(right_out)))


def likely_partners(df: DataFrame, others: DataFrame, key: str, number: int) -> DataFrame:
    """The rows of ``df`` that can have a partner in ``others``, which has about ``number`` keys; a join decides.

    About one in ten of the rest stays too. A bit for each hashed key is broadcast, 16 MB at most, so that wide rows
    without a partner are never moved for the join. With over a hundred million keys fewer rows are left out.
    """
    bitmaps = min(4096, number * 10 // 32768 + 1)
    place = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(bitmaps * 32768)) + 1
    bits = (others.select(place.alias("_at")).groupBy(F.bitmap_bucket_number("_at").alias("_map"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_at")).alias("_bits")))
    byte = F.expr("cast(conv(hex(substring(_bits, cast(bitmap_bit_position(_at) div 8 as int) + 1, 1)), 16, 10) as int)")
    return (df.withColumn("_at", place).withColumn("_map", F.bitmap_bucket_number("_at")).join(F.broadcast(bits), "_map")
            .filter(F.getbit(byte, F.expr("cast(bitmap_bit_position(_at) % 8 as int)")) == 1).select(df.columns))
