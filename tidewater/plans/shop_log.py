"""Analyses of the combined traffic log: shop, app and ad events of one population of users.

Text is compared exactly, and re-sent events are events of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.sequence import row_numbers, running_aggregates
from tidewater.session import scratch_path
from tidewater.sources import read_table

__all__ = ["ad_purchase_attribution", "ad_click_blacklist", "traffic_running_counts", "hot_items"]

ATTRIBUTION_MS = 24 * 3600 * 1000
DAILY_CLICKS = 100
TOP_ITEMS = 5


def ad_purchase_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every purchase with the last ad its user clicked in the 24 hours before.

    One ordered scan over clicks and purchases carries the latest click along,
    so no click is joined with every purchase of its user.
    """
    log = read_table(spark, base_dir, "traffic_log")
    bought = (F.col("source") == "shop") & (F.col("behavior") == "buy")
    clicked = (F.col("source") == "ad") & F.col("ad_id").isNotNull()
    # A click at the purchase's own time counts, so clicks come first within a time.
    rows = log.where(bought | clicked).select(
        "seq", "user_id", "ts", F.coalesce(bought, F.lit(False)).cast("int").alias("buy"),
        F.when(clicked, F.struct("ts", "seq", "ad_id")).alias("click"))
    seen = running_aggregates(rows, ["user_id"], ["ts", "buy", "seq"], {"last": ("max", F.col("click"))})
    lag = F.col("ts") - F.col("last.ts")
    near = lag <= ATTRIBUTION_MS
    return seen.where("buy = 1").select("seq", "user_id", "ts", F.when(near, F.col("last.seq")).alias("click_seq"),
                                        F.when(near, F.col("last.ad_id")).alias("ad_id"), F.when(near, lag).alias("lag_ms"))


def numbered_clicks(log: DataFrame) -> DataFrame:
    """Ad clicks with their UTC ``day`` and ``click``, their number within user, ad and day in arrival order."""
    clicks = log.where((F.col("source") == "ad") & F.col("ad_id").isNotNull()).select(
        "seq", "user_id", "ad_id", "province", F.to_date(F.timestamp_millis("ts")).alias("day"))
    return row_numbers(clicks, ["user_id", "ad_id", "day"], ["seq"], "click")


def blacklist(clicks: DataFrame, most: int = DAILY_CLICKS) -> DataFrame:
    """``user_id, ad_id, day, seq`` of each user's first blocked click on an ad and day."""
    return clicks.where(F.col("click") == most + 1).select("user_id", "ad_id", "day", "seq")


def ad_click_blacklist(spark: SparkSession, base_dir: str, blacklist_dir: str | None = None) -> DataFrame:
    """Accepted and blocked clicks per day, province and ad.

    A user's clicks on one ad beyond 100 a day are blocked.  The blacklist is
    written as a table to ``blacklist_dir``, or else to the scratch folder.
    """
    clicks = numbered_clicks(read_table(spark, base_dir, "traffic_log"))
    blacklist(clicks).write.parquet(blacklist_dir or scratch_path(spark, "blacklist"))
    return clicks.groupBy("day", "province", "ad_id").agg(
        F.count_if(F.col("click") <= DAILY_CLICKS).alias("clicks"), F.count_if(F.col("click") > DAILY_CLICKS).alias("blocked"))


def traffic_running_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each page view, app event and ad click with its counter's value so far.

    Page views share one counter; app events are counted by behaviour and
    channel, ad clicks by province and ad.
    """
    log = read_table(spark, base_dir, "traffic_log").where("source in ('app', 'ad') or source = 'shop' and behavior = 'pv'")
    counter = F.when(F.col("source") == "app", F.to_json(F.array("behavior", "channel"))).when(
        F.col("source") == "ad", F.to_json(F.array("province", F.col("ad_id").cast("string")))).otherwise("")
    counted = row_numbers(log.withColumn("counter", F.concat("source", counter)), ["counter"], ["seq"], "n")
    return counted.select("seq", "source", "behavior", "channel", "province", "ad_id", "n")


def hot_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most viewed items of each hour, with hours starting every 5 minutes.

    Views are counted per 5 minutes first; a window adds up twelve such counts.
    """
    views = read_table(spark, base_dir, "user_behavior").where("behavior = 'pv'")
    step = views.groupBy(F.floor(F.col("ts") / 300).alias("step"), "item_id").agg(F.count("*").alias("views"))
    counts = (step.withColumn("start", F.explode(F.sequence(F.col("step") - 11, F.col("step"))))
              .groupBy("start", "item_id").agg(F.sum("views").alias("n")))
    rank = F.row_number().over(Window.partitionBy("start").orderBy(F.desc("n"), "item_id"))
    return counts.withColumn("rank", rank).where(F.col("rank") <= TOP_ITEMS).select(
        F.timestamp_seconds(F.col("start") * 300).alias("window_start"), F.timestamp_seconds(F.col("start") * 300 + 3600).alias("window_end"), "rank", "item_id", "n")


AD_PURCHASE_ATTRIBUTION_SQL = """
WITH c AS (SELECT * FROM traffic_log WHERE source = 'ad' AND ad_id IS NOT NULL)
SELECT b.seq, b.user_id, b.ts, arg_max(c.seq, (c.ts, c.seq)) AS click_seq, arg_max(c.ad_id, (c.ts, c.seq)) AS ad_id, b.ts - max(c.ts) AS lag_ms
FROM traffic_log b LEFT JOIN c ON c.user_id = b.user_id AND b.ts - c.ts BETWEEN 0 AND 86400000
WHERE b.source = 'shop' AND b.behavior = 'buy' GROUP BY b.seq, b.user_id, b.ts
"""
AD_CLICK_BLACKLIST_SQL = """
WITH c AS (SELECT *, CAST(make_timestamp(ts * 1000) AS DATE) AS day FROM traffic_log WHERE source = 'ad' AND ad_id IS NOT NULL),
     r AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY seq) AS k FROM c)
SELECT day, province, ad_id, count(*) FILTER (k <= 100) AS clicks, count(*) FILTER (k > 100) AS blocked FROM r GROUP BY ALL
"""
TRAFFIC_RUNNING_COUNTS_SQL = """
SELECT seq, source, behavior, channel, province, ad_id, row_number() OVER (
    PARTITION BY source, CASE WHEN source = 'app' THEN behavior END, CASE WHEN source = 'app' THEN channel END,
                 CASE WHEN source = 'ad' THEN province END, CASE WHEN source = 'ad' THEN ad_id END ORDER BY seq) AS n
FROM traffic_log WHERE source IN ('app', 'ad') OR source = 'shop' AND behavior = 'pv'
"""
HOT_ITEMS_SQL = """
WITH v AS (SELECT item_id, unnest(range(ts // 300 - 11, ts // 300 + 1)) AS s FROM user_behavior WHERE behavior = 'pv'),
     n AS (SELECT s, item_id, count(*) AS n FROM v GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY n DESC, item_id) AS rank FROM n)
SELECT make_timestamp(s * 300000000) AS window_start, make_timestamp(s * 300000000) + INTERVAL 1 HOUR AS window_end, rank, item_id, n FROM r WHERE rank <= 5
"""
