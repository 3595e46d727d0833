"""Event times in the formats that message producers use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.operators.relational import strip

CLOCK = r"^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2}(\.\d+)?)$"
#: With a T, an offset follows; it is dropped, since times are kept as the clock showed them.
ISO = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+-]\d{2}:?\d{2})$"
SLASHED = r"^\d{4}/\d{1,2}/\d{1,2}$"


def event_time(text: Column) -> Column:
    """The time of day and date of a text such as ``2026-03-01 10:00:00.25`` or ``2026-03-01T10:00:00+08:00``, else NULL."""
    t = strip(text)
    found = F.lit(None).cast("string")
    for pattern in (CLOCK, ISO):
        clock = F.concat(F.regexp_extract(t, pattern, 1), F.lit(" "), F.regexp_extract(t, pattern, 2))
        found = F.when(t.rlike(pattern), clock).otherwise(found)
    return found.try_cast("timestamp")


def event_day(text: Column) -> Column:
    """The day of a text with an event time, or of a bare date such as ``2026/3/1``, else NULL."""
    t = strip(text)
    return F.coalesce(event_time(text).cast("date"),
                      F.when(t.rlike(SLASHED), F.try_to_timestamp(t, F.lit("y/M/d"))).cast("date"))
