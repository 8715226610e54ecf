"""Shop traffic: page views and unique visitors from the user behaviour log.

A page view is a row whose ``behavior`` is exactly ``pv``; misspellings and
nulls are not views, duplicate rows are separate views.  Hours are
epoch-aligned ``[start, start + 1 h)`` of event time ``ts`` (epoch seconds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.sequence import SplitOptions, running_aggregates
from tidewater.operators.windows import time_window_aggregate
from tidewater.session import checkpoint_root
from tidewater.sources import read_table

__all__ = ["page_views", "unique_visitors", "unique_visitors_running", "hourly_page_views",
           "hourly_unique_visitors", "approx_hourly_unique_visitors", "behavior_counts_by_category"]

# Size of the hourly visitor sketch: 2^14 hashes, about 0.8 % relative
# standard error beyond as many visitors (5 % is over six standard errors).
SKETCH_LG_K = 14


def page_view_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """User and event time of every page view."""
    ub = read_table(spark, base_dir, "user_behavior")
    return ub.where(F.col("behavior") == "pv").select("user_id", "ts")


def page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total page views: exactly one row, 0 when there are none."""
    return page_view_rows(spark, base_dir).agg(F.count(F.lit(1)).alias("pv"))


def unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of distinct users with a page view (one row)."""
    return page_view_rows(spark, base_dir).agg(F.count_distinct("user_id").alias("uv"))


def unique_visitors_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct page-view users so far, at every event-time second with views.

    Each user counts at their first view; the per-second counts of first
    views are then summed in time order.  The prefix sum runs over seconds,
    not rows, split into UTC days with a carried total per day, so no task
    holds more than one day of seconds.
    """
    pv = page_view_rows(spark, base_dir)
    firsts = pv.groupBy("user_id").agg(F.min("ts").alias("ts")).groupBy("ts").agg(F.count(F.lit(1)).alias("new_users"))
    seconds = pv.select("ts").distinct()
    # One row per second with views: bounded by the time span, not the log.
    # Both branches of the day-chunked prefix sum read it, so it is written
    # once to the shared checkpoint folder (which also cuts its lineage).
    checkpoint_root(spark)
    per_second = seconds.join(firsts, "ts", "left").fillna(0, ["new_users"]).checkpoint(eager=True)
    # One chunk per UTC day: at most 86,400 seconds per window task.
    by_day = SplitOptions(chunk_by=F.floor(F.col("ts") / 86400))
    res = running_aggregates(per_second, [], ["ts"], {"uv_so_far": ("sum", F.col("new_users"))}, opts=by_day)
    return res.select("ts", F.col("uv_so_far").cast("long").alias("uv_so_far"))


def _hourly(pv: DataFrame, aggs) -> DataFrame:
    return time_window_aggregate(pv, [], F.timestamp_seconds("ts"), "1 hour", aggs)


def hourly_page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per hour."""
    return _hourly(page_view_rows(spark, base_dir), {"pv": F.count(F.lit(1))})


def hourly_unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct users per hour."""
    return _hourly(page_view_rows(spark, base_dir), {"uv": F.count_distinct("user_id")})


def approx_hourly_unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct visitors per hour from one theta sketch per hour.

    Memory per hour is bounded by the sketch (``SKETCH_LG_K``), whatever the
    number of visitors.  Up to the sketch's size the count is exact.
    """
    sketched = _hourly(page_view_rows(spark, base_dir), {"sketch": F.theta_sketch_agg("user_id", SKETCH_LG_K)})
    return sketched.select("window_start", "window_end", F.theta_sketch_estimate("sketch").cast("long").alias("uv_approx"))


def behavior_counts_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions per category and behaviour as stored; null behaviour left out."""
    ub = read_table(spark, base_dir, "user_behavior")
    return (ub.where(F.col("behavior").isNotNull())
            .groupBy("category_id", "behavior").agg(F.count(F.lit(1)).alias("n")))


_PV = "(SELECT user_id, ts FROM user_behavior WHERE behavior = 'pv')"
_HOUR = "make_timestamp((ts - ts % 3600) * 1000000)"

PAGE_VIEWS_SQL = f"SELECT count(*) AS pv FROM {_PV}"
UNIQUE_VISITORS_SQL = f"SELECT count(DISTINCT user_id) AS uv FROM {_PV}"
UNIQUE_VISITORS_RUNNING_SQL = f"""
WITH firsts AS (SELECT user_id, min(ts) AS ts FROM {_PV} GROUP BY user_id),
     news AS (SELECT ts, count(*) AS n FROM firsts GROUP BY ts),
     secs AS (SELECT DISTINCT ts FROM {_PV})
SELECT s.ts, CAST(sum(coalesce(n.n, 0)) OVER (ORDER BY s.ts) AS BIGINT) AS uv_so_far
FROM secs s LEFT JOIN news n USING (ts)
"""
HOURLY_PAGE_VIEWS_SQL = f"""
SELECT {_HOUR} AS window_start, {_HOUR} + INTERVAL 1 HOUR AS window_end, count(*) AS pv
FROM {_PV} GROUP BY ALL
"""
HOURLY_UNIQUE_VISITORS_SQL = f"""
SELECT {_HOUR} AS window_start, {_HOUR} + INTERVAL 1 HOUR AS window_end, count(DISTINCT user_id) AS uv
FROM {_PV} GROUP BY ALL
"""
BEHAVIOR_COUNTS_BY_CATEGORY_SQL = """
SELECT category_id, behavior, count(*) AS n FROM user_behavior
WHERE behavior IS NOT NULL GROUP BY ALL
"""
