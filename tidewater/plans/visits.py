"""Visits and visitors of the shop, from the traffic log, and items bought together.

The log is described in ``plans.shop_log``.  Functions ending in ``_stream``
take a streaming frame of the log in arrival order and give the same rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.folds import OrderedFold, group_fold
from tidewater.operators.sequence import row_numbers, running_aggregates
from tidewater.operators.windows import numbered_sessions
from tidewater.sources import read_table
from tidewater.streaming.folds import first_sight_stream, running_fold_stream, session_fold_stream

__all__ = ["shop_visits", "traffic_daily_visitors", "items_bought_together"]

VISIT_GAP_MS = 30 * 60 * 1000
TOP_PARTNERS = 5


# -- how far each visit got towards a purchase ------------------------------------

def _lift_event(rows: pd.DataFrame) -> dict[str, np.ndarray]:
    """What an event does to a visitor who got to depth 0, 1 or 2 before it."""
    shop = (rows["source"] == "shop").to_numpy()
    steps = [shop & (rows["behavior"] == name).to_numpy() for name in ("pv", "cart", "buy")]
    return {"visit_start": rows["ts"], "visit_end": rows["ts"], "n": np.ones(len(rows)), **{f"from_{depth}": depth + step for depth, step in enumerate(steps)}}


def _join_stretches(left: dict[str, np.ndarray], right: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    # A visitor leaves the left part at some depth and enters the right one there; depth 3 is the last.
    onward = np.stack([right["from_0"], right["from_1"], right["from_2"], np.full(len(right["n"]), 3)])
    at = np.arange(len(right["n"]))
    return {"visit_start": left["visit_start"], "visit_end": right["visit_end"], "n": left["n"] + right["n"],
            **{name: onward[left[name], at] for name in ("from_0", "from_1", "from_2")}}


FUNNEL = OrderedFold(["ts", "source", "behavior"], dict.fromkeys(("visit_start", "visit_end", "n", "from_0", "from_1", "from_2"), "bigint"), _lift_event, _join_stretches)


def _visits(folded: DataFrame) -> DataFrame:
    return folded.select("user_id", "visit_start", "visit_end", "n", F.col("from_0").cast("int").alias("depth"))


def shop_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's events cut into visits where they pause for over 30 minutes.

    ``depth`` is 1 with a page view, 2 with a cart event after one, 3 with a
    purchase after such a cart event, else 0.
    """
    log = read_table(spark, base_dir, "traffic_log").select("user_id", "ts", "seq", "source", "behavior")
    return _visits(group_fold(numbered_sessions(log, ["user_id"], "ts", VISIT_GAP_MS, "seq"), ["user_id", "_session"], ["ts", "seq"], FUNNEL))


def shop_visits_stream(log: DataFrame, delay: str) -> DataFrame:
    """``shop_visits`` on a stream with disorder of up to ``delay``; a visit comes out once nothing can join it."""
    return _visits(session_fold_stream(log, ["user_id"], "ts", VISIT_GAP_MS, "seq", FUNNEL, delay))


# -- distinct visitors so far -------------------------------------------------------

def _views(log: DataFrame) -> DataFrame:
    return log.where("source = 'shop' and behavior = 'pv'").select("seq", "user_id", F.to_date(F.timestamp_millis("ts")).alias("day"))


def traffic_daily_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page view with its day's distinct visitors so far, and how many of them never came before that day's visit."""
    ever = row_numbers(_views(read_table(spark, base_dir, "traffic_log")), ["user_id"], ["seq"], "view")
    today = row_numbers(ever, ["user_id", "day"], ["seq"], "view_of_day")
    one = lambda name: ("sum", (F.col(name) == 1).cast("long"))
    return running_aggregates(today, ["day"], ["seq"], {"uv": one("view_of_day"), "uv_new": one("view")}).select("seq", "user_id", "day", "uv", "uv_new")


VISITORS = OrderedFold(["first", "first_of_value"], {"uv": "bigint", "uv_new": "bigint"}, lambda rows: {"uv": rows["first_of_value"], "uv_new": rows["first"]},
                       lambda left, right: {name: left[name] + right[name] for name in left})


def traffic_daily_visitors_stream(log: DataFrame) -> DataFrame:
    """``traffic_daily_visitors`` on a stream: one step remembers each user's days, the next counts per day."""
    seen = first_sight_stream(_views(log), ["user_id"], ["seq"], "day")
    return running_fold_stream(seen, ["day"], ["seq"], VISITORS).select("seq", "user_id", "day", "uv", "uv_new")


# -- items bought by the same users -------------------------------------------------

def items_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every bought item the five others that most of its buyers also bought.

    Pairs are counted once, with the smaller item first, and turned around afterwards.
    """
    bought = read_table(spark, base_dir, "user_behavior").where("behavior = 'buy'").select("user_id", "item_id").distinct()
    pairs = (bought.join(bought.withColumnRenamed("item_id", "other_item_id"), "user_id").where("item_id < other_item_id")
             .groupBy("item_id", "other_item_id").agg(F.count("*").alias("n")))
    both = pairs.unionByName(pairs.select(F.col("other_item_id").alias("item_id"), F.col("item_id").alias("other_item_id"), "n"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("n"), "other_item_id"))
    return both.withColumn("rank", rank).where(F.col("rank") <= TOP_PARTNERS).select("item_id", "rank", "other_item_id", "n")


SHOP_VISITS_SQL = """
WITH g AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) > 1800000 AS pause FROM traffic_log),
     v AS (SELECT *, count(*) FILTER (pause) OVER (PARTITION BY user_id ORDER BY ts, seq) AS visit,
                  CASE WHEN source = 'shop' THEN behavior END AS step FROM g),
     p AS (SELECT *, count(*) FILTER (step = 'pv') OVER w > 0 AS viewed FROM v WINDOW w AS (PARTITION BY user_id, visit ORDER BY ts, seq)),
     c AS (SELECT *, count(*) FILTER (step = 'cart' AND viewed) OVER w > 0 AS carted FROM p WINDOW w AS (PARTITION BY user_id, visit ORDER BY ts, seq))
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS n,
       CAST(max(CASE WHEN step = 'buy' AND carted THEN 3 WHEN carted THEN 2 WHEN viewed THEN 1 ELSE 0 END) AS INTEGER) AS depth
FROM c GROUP BY user_id, visit
"""
TRAFFIC_DAILY_VISITORS_SQL = """
WITH v AS (SELECT seq, user_id, CAST(make_timestamp(ts * 1000) AS DATE) AS day FROM traffic_log WHERE source = 'shop' AND behavior = 'pv'),
     f AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) = 1 AS new, row_number() OVER (PARTITION BY user_id, day ORDER BY seq) = 1 AS first FROM v)
SELECT seq, user_id, day, count(*) FILTER (first) OVER w AS uv, count(*) FILTER (new) OVER w AS uv_new FROM f WINDOW w AS (PARTITION BY day ORDER BY seq)
"""
ITEMS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id FROM user_behavior WHERE behavior = 'buy'),
     p AS (SELECT a.item_id, o.item_id AS other_item_id, count(*) AS n FROM b a JOIN b o ON a.user_id = o.user_id AND a.item_id <> o.item_id GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY n DESC, other_item_id) AS rank, other_item_id, n FROM p QUALIFY rank <= 5
"""
