"""Jobs over the event stream's table (``events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.aggregates import register_streaks
from tessera.sources.tables import read_table

STREAK_QUERY = """
SELECT user_id, event_type, run.active_days, run.longest_streak, run.streak_start
FROM (SELECT user_id, event_type, activity_streak(day) AS run
      FROM (SELECT DISTINCT user_id, event_type, CAST(ts AS DATE) AS day FROM {events}
            WHERE user_id IS NOT NULL AND ts IS NOT NULL)
      GROUP BY user_id, event_type)
"""


def user_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active days and the longest run of consecutive active days, per user and event type."""
    register_streaks(spark)
    return spark.sql(STREAK_QUERY, events=read_table(spark, data_dir, "events"))


USER_ACTIVITY_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT user_id, event_type, CAST(ts AS DATE) AS day FROM events
           WHERE user_id IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY user_id, event_type ORDER BY day) AS INTEGER) AS run FROM d),
r AS (SELECT user_id, event_type, run, count(*) AS n, min(day) AS start FROM g GROUP BY ALL)
SELECT user_id, event_type, CAST(sum(n) AS BIGINT) AS active_days, max(n) AS longest_streak,
       arg_min(start, (-n, start)) AS streak_start
FROM r GROUP BY ALL
"""
