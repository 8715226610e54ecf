"""App marketing funnel: events per behaviour and channel.

Duplicate rows count; a null channel is a group of its own; ``ts`` is epoch
milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.windows import time_window_aggregate
from tidewater.sources import read_table

__all__ = ["marketing_by_channel", "marketing_by_behavior", "marketing_channel_hourly"]


def marketing_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per behaviour and channel."""
    me = read_table(spark, base_dir, "marketing_events")
    return me.groupBy("behavior", "channel").agg(F.count(F.lit(1)).alias("n_events"))


def marketing_by_behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per behaviour."""
    me = read_table(spark, base_dir, "marketing_events")
    return me.groupBy("behavior").agg(F.count(F.lit(1)).alias("n_events"))


def marketing_channel_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly events per channel and behaviour."""
    me = read_table(spark, base_dir, "marketing_events")
    res = time_window_aggregate(me, ["behavior", "channel"], F.timestamp_millis("ts"), "1 hour",
                                {"n_events": F.count(F.lit(1))})
    return res.select("window_start", "window_end", "behavior", "channel", "n_events")


MARKETING_BY_CHANNEL_SQL = """
SELECT behavior, channel, count(*) AS n_events FROM marketing_events GROUP BY ALL
"""
MARKETING_BY_BEHAVIOR_SQL = """
SELECT behavior, count(*) AS n_events FROM marketing_events GROUP BY ALL
"""
MARKETING_CHANNEL_HOURLY_SQL = """
SELECT make_timestamp((ts - ts % 3600000) * 1000) AS window_start,
       make_timestamp((ts - ts % 3600000) * 1000) + INTERVAL 1 HOUR AS window_end,
       behavior, channel, count(*) AS n_events
FROM marketing_events GROUP BY ALL
"""
