"""Failed-login detection.

Per user, events are ordered by ``(ts, seq)`` for the pattern checks (ties in
``ts`` are real and ``seq`` breaks them), or by arrival ``seq`` for the
hand-written check.  Matches overlap: three quick failures give two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.patterns import Stage, Within, match_pattern, repeated_relaxed
from tidewater.operators.sequence import with_neighbors
from tidewater.sources import read_table

__all__ = ["login_fail_consecutive", "login_fail_relaxed", "login_fail_arrival"]

FAIL_BOUND_SECONDS = 2


def logins(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sign-in log."""
    return read_table(spark, base_dir, "login_events")


def _pair_out(m: DataFrame) -> DataFrame:
    return m.select("user_id", F.col("first.seq").alias("first_seq"), F.col("second.seq").alias("second_seq"),
                    F.col("first.ts").alias("first_ts"), F.col("second.ts").alias("second_ts"))


def consecutive_failures(events: DataFrame, bound: float = FAIL_BOUND_SECONDS) -> DataFrame:
    """Two directly consecutive failures less than ``bound`` apart."""
    fail = F.col("event_type") == "fail"
    m = match_pattern(events, ["user_id"], ["ts", "seq"], [Stage("first", fail), Stage("second", fail)],
                      ["seq", "ts"], "strict", Within("ts", bound))
    return _pair_out(m)


def relaxed_failures(events: DataFrame, bound: float = FAIL_BOUND_SECONDS) -> DataFrame:
    """Two failures less than ``bound`` apart; successes between are ignored."""
    m = repeated_relaxed(events, ["user_id"], ["ts", "seq"], F.col("event_type") == "fail", 2,
                         ["seq", "ts"], names=["first", "second"], within=Within("ts", bound))
    return _pair_out(m)


def arrival_failures(events: DataFrame, bound: float = FAIL_BOUND_SECONDS) -> DataFrame:
    """Hand-written check in arrival order: a failure whose user's previous
    event (by ``seq``) is also a failure at most ``bound`` earlier (a negative
    difference passes).  Any other event resets the user."""
    nb = with_neighbors(events, ["user_id"], ["seq"], ["event_type", "ts", "seq"], [-1])
    hit = ((F.col("event_type") == "fail") & (F.col("prev1_event_type") == "fail")
           & (F.col("ts") - F.col("prev1_ts") <= bound))
    return nb.where(hit).select("user_id", F.col("prev1_seq").alias("first_seq"), F.col("seq").alias("second_seq"),
                                F.col("prev1_ts").alias("first_ts"), F.col("ts").alias("second_ts"))


def login_fail_consecutive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two consecutive failures under 2 s."""
    return consecutive_failures(logins(spark, base_dir))


def login_fail_relaxed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two failures under 2 s, successes between ignored."""
    return relaxed_failures(logins(spark, base_dir))


def login_fail_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival-order failure after a failure within 2 s."""
    return arrival_failures(logins(spark, base_dir))


LOGIN_FAIL_CONSECUTIVE_SQL = """
WITH o AS (SELECT user_id, seq, ts, event_type, lead(seq) OVER w AS s2, lead(ts) OVER w AS t2,
                  lead(event_type) OVER w AS e2
           FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, seq AS first_seq, s2 AS second_seq, ts AS first_ts, t2 AS second_ts FROM o
WHERE event_type = 'fail' AND e2 = 'fail' AND t2 - ts < 2
"""
LOGIN_FAIL_RELAXED_SQL = """
WITH o AS (SELECT user_id, seq, ts, lead(seq) OVER w AS s2, lead(ts) OVER w AS t2
           FROM login_events WHERE event_type = 'fail' WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, seq AS first_seq, s2 AS second_seq, ts AS first_ts, t2 AS second_ts FROM o
WHERE t2 - ts < 2
"""
LOGIN_FAIL_ARRIVAL_SQL = """
WITH o AS (SELECT user_id, seq, ts, event_type, lag(seq) OVER w AS s1, lag(ts) OVER w AS t1,
                  lag(event_type) OVER w AS e1
           FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY seq))
SELECT user_id, s1 AS first_seq, seq AS second_seq, t1 AS first_ts, ts AS second_ts FROM o
WHERE event_type = 'fail' AND e1 = 'fail' AND ts - t1 <= 2
"""
