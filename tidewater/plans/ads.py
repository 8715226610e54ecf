"""Ad clicks per province and ad.  Every row is a click; duplicates count;
province names are compared as stored (a space is part of the name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.windows import time_window_aggregate
from tidewater.sources import read_table

__all__ = ["ad_clicks_by_province", "ad_clicks_province_hourly"]


def clicks_by_province(clicks: DataFrame) -> DataFrame:
    """Works on a batch frame or a stream (update or complete mode)."""
    return clicks.groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


def ad_clicks_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per province and ad."""
    return clicks_by_province(read_table(spark, base_dir, "ad_clicks"))


def ad_clicks_province_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly clicks per province and ad."""
    ac = read_table(spark, base_dir, "ad_clicks")
    res = time_window_aggregate(ac, ["province", "ad_id"], F.timestamp_seconds("ts"), "1 hour",
                                {"clicks": F.count(F.lit(1))})
    return res.select("window_start", "window_end", "province", "ad_id", "clicks")


AD_CLICKS_BY_PROVINCE_SQL = """
SELECT province, ad_id, count(*) AS clicks FROM ad_clicks GROUP BY ALL
"""
AD_CLICKS_PROVINCE_HOURLY_SQL = """
SELECT make_timestamp((ts - ts % 3600) * 1000000) AS window_start,
       make_timestamp((ts - ts % 3600) * 1000000) + INTERVAL 1 HOUR AS window_end,
       province, ad_id, count(*) AS clicks
FROM ad_clicks GROUP BY ALL
"""
