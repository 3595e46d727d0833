"""Aggregates of this library that SQL queries call by name."""

from __future__ import annotations

from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf

RUN_TYPE = "struct<active_days: bigint, longest_streak: bigint, streak_start: date>"


def longest_run(days: pa.Array) -> dict:
    """Distinct days, and length and first day of the longest run of consecutive days; the earliest of equal runs."""
    found = sorted(pc.unique(pc.drop_null(days.cast(pa.date32()))).to_pylist())
    best, first, start = 0, None, 0
    for at, day in enumerate(found):
        if at and day - found[at - 1] != timedelta(days=1):
            start = at
        if at - start + 1 > best:
            best, first = at - start + 1, found[start]
    return {"active_days": len(found), "longest_streak": best, "streak_start": first}


def register_streaks(spark: SparkSession, name: str = "activity_streak") -> None:
    """Offer ``name(day)`` to SQL, for any date or timestamp column and any grouping, or none.

    It returns the fields of ``RUN_TYPE``. NULLs and repeated days change nothing; without any day the counts are 0 and the
    start is NULL. Python aggregates receive a whole group, so a query over very active keys selects distinct days
    first: Spark removes repeats before the shuffle, and a group then has one row for each day of the calendar.
    """
    @arrow_udf(RUN_TYPE)
    def streak(days: pa.Array) -> dict:
        return longest_run(days)

    spark.udf.register(name, streak)
