"""Synthetic sensor and marketing events at any scale, for load tests.

Rows come from ``spark.range`` and every field is a hash of (seed, row id,
field), so generation is parallel, repeatable and needs no driver-side
randomness.  A share of rows can be given to one hot key to test skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Marketing behaviours and channels of the generated events.
BEHAVIORS = ["download", "install", "update", "uninstall"]
CHANNELS = ["app_market", "browser", "search_ads", "social", "video_feed", "partner", "sms"]


def _uniform(seed: int, field: str, n: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(field)), F.lit(n))


def sensor_readings(spark: SparkSession, rows: int, ids: int = 1000, seed: int = 42,
                    start_ts: int = 1_775_433_600, hot_share: float = 0.0,
                    partitions: int | None = None) -> DataFrame:
    """``seq, id, ts, vc, ingest_time`` with about ``rows / ids`` readings per id."""
    base = spark.range(0, rows, 1, partitions)
    hot = _uniform(seed, "hot", 1_000_000) < F.lit(int(hot_share * 1_000_000))
    sensor = F.when(hot, F.lit(1)).otherwise(_uniform(seed, "id", ids) + 1)
    # Spread over one week of event time, in row order.
    ts = F.lit(start_ts) + F.floor(F.col("id") * F.lit(604_800.0 / max(rows, 1)))
    return base.select(
        F.col("id").alias("seq"), F.concat(F.lit("sensor_"), sensor.cast("string")).alias("id"),
        ts.cast("long").alias("ts"), _uniform(seed, "vc", 100).cast("int").alias("vc"),
        F.timestamp_seconds(ts).alias("ingest_time"))


def marketing_events(spark: SparkSession, rows: int, seed: int = 42, start_ms: int = 1_775_433_600_000,
                     partitions: int | None = None) -> DataFrame:
    """``user_id, behavior, channel, ts`` (ts in epoch milliseconds)."""
    base = spark.range(0, rows, 1, partitions)
    behaviors = F.array(*[F.lit(b) for b in BEHAVIORS])
    channels = F.array(*[F.lit(c) for c in CHANNELS])
    return base.select(
        _uniform(seed, "user", 1_000_000).alias("user_id"),
        F.element_at(behaviors, (_uniform(seed, "behavior", len(BEHAVIORS)) + 1).cast("int")).alias("behavior"),
        F.element_at(channels, (_uniform(seed, "channel", len(CHANNELS)) + 1).cast("int")).alias("channel"),
        (F.lit(start_ms) + F.col("id") * 2000).alias("ts"))
