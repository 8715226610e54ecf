"""Order payment matching and timeouts.

Per order, events are ordered by ``(ts, seq)``.  A creation's *next event*
is the order's following event, whatever its type.  With bound ``T``:
``paid`` if it is a payment less than ``T`` later, ``timeout`` if there is
none or it comes ``T`` or more later, otherwise ``broken``.  One pass gives
all three; matches and timeouts are its two outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.patterns import next_event_status
from tidewater.sources import read_table

__all__ = ["order_pay_status", "order_pay_match", "order_pay_timeout", "order_status_daily"]

PAY_BOUND_SECONDS = 900


def order_status(events: DataFrame, bound: float = PAY_BOUND_SECONDS) -> DataFrame:
    """Every creation with its status and next event's fields."""
    res = next_event_status(events, ["order_id"], ["ts", "seq"], F.col("event_type") == "create",
                            F.col("event_type") == "pay", "ts", bound, ["seq", "tx_id"])
    return res.withColumn("status", F.when(F.col("status") == "matched", F.lit("paid")).otherwise(F.col("status")))


def _status(spark, base_dir):
    return order_status(read_table(spark, base_dir, "order_events"))


def order_pay_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid / timeout / broken per order creation."""
    return _status(spark, base_dir).select("order_id", F.col("seq").alias("create_seq"),
                                           F.col("ts").alias("create_ts"), "status")


def order_pay_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Creations matched to their payment within 15 minutes."""
    res = _status(spark, base_dir).where(F.col("status") == "paid")
    return res.select("order_id", F.col("seq").alias("create_seq"), F.col("next1_seq").alias("pay_seq"),
                      F.col("ts").alias("create_ts"), F.col("next1_ts").alias("pay_ts"),
                      F.col("next1_tx_id").alias("tx_id"))


def order_pay_timeout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Creations with no next event within 15 minutes."""
    res = _status(spark, base_dir).where(F.col("status") == "timeout")
    return res.select("order_id", F.col("seq").alias("create_seq"), F.col("ts").alias("create_ts"))


def order_status_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Creations per UTC day of ``create_ts`` by outcome, with the paid share."""
    st = order_pay_status(spark, base_dir)
    counts = st.groupBy(F.to_date(F.timestamp_seconds("create_ts")).alias("day")).agg(
        F.count(F.when(F.col("status") == "paid", 1)).alias("n_paid"),
        F.count(F.when(F.col("status") == "timeout", 1)).alias("n_timeout"),
        F.count(F.when(F.col("status") == "broken", 1)).alias("n_broken"))
    total = F.col("n_paid") + F.col("n_timeout") + F.col("n_broken")
    return counts.withColumn("paid_share", F.col("n_paid").cast("double") / total)


_NEXT = """
WITH o AS (SELECT order_id, seq, ts, event_type, lead(seq) OVER w AS s2, lead(ts) OVER w AS t2,
                  lead(event_type) OVER w AS e2, lead(tx_id) OVER w AS x2
           FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY ts, seq)),
     st AS (SELECT *, CASE WHEN t2 IS NULL OR t2 - ts >= 900 THEN 'timeout'
                           WHEN e2 = 'pay' THEN 'paid' ELSE 'broken' END AS status
            FROM o WHERE event_type = 'create')
"""
ORDER_PAY_STATUS_SQL = _NEXT + "SELECT order_id, seq AS create_seq, ts AS create_ts, status FROM st"
ORDER_PAY_MATCH_SQL = _NEXT + """
SELECT order_id, seq AS create_seq, s2 AS pay_seq, ts AS create_ts, t2 AS pay_ts, x2 AS tx_id
FROM st WHERE status = 'paid'
"""
ORDER_PAY_TIMEOUT_SQL = _NEXT + "SELECT order_id, seq AS create_seq, ts AS create_ts FROM st WHERE status = 'timeout'"
ORDER_STATUS_DAILY_SQL = _NEXT + """
SELECT CAST(make_timestamp(ts * 1000000) AS DATE) AS day,
       count(*) FILTER (WHERE status = 'paid') AS n_paid,
       count(*) FILTER (WHERE status = 'timeout') AS n_timeout,
       count(*) FILTER (WHERE status = 'broken') AS n_broken,
       count(*) FILTER (WHERE status = 'paid') / count(*) AS paid_share
FROM st GROUP BY ALL
"""
