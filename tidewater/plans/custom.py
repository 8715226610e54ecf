"""User-written logic over the event logs: general patterns with per-stage
conditions, and keyed functions with state and event-time timers.

``pattern_custom_select`` runs three patterns a monitoring team writes by
hand and shapes their matches with one output builder:

* sensors — a level of at least 60, then (later) a reading below 30, then
  (later) one of at least 60 again, within 60 s: an unstable level;
* logins — a failure followed (later) by a success within 10 s: a user who
  got in after failing;
* orders — a creation followed (later, other events allowed between) by a
  payment within 900 s.

``keyed_user_function`` runs two keyed functions with timers:

* sensors — a level that keeps rising for 5 s of event time raises an
  alert when the timer fires (a drop cancels it);
* logins — a failure with no success by the same user within 10 s raises
  an alert when the timer fires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.combine import union_all
from tidewater.operators.patterns import Stage, Within, match_pattern
from tidewater.operators.usercode import KeyedFunction, keyed_process
from tidewater.sources import read_table

__all__ = ["pattern_custom_select", "keyed_user_function"]

PATTERN_OUT = ["pattern", "key", "first_seq", "last_seq", "first_ts", "last_ts", "n_stages"]


def select_matches(matches: DataFrame, name: str, key: str, stages: list[str]) -> DataFrame:
    """Output builder over named stages: first and last stage of a match."""
    first, last = stages[0], stages[-1]
    return matches.select(F.lit(name).alias("pattern"), F.col(key).cast("string").alias("key"),
                          F.col(f"{first}.seq").alias("first_seq"), F.col(f"{last}.seq").alias("last_seq"),
                          F.col(f"{first}.ts").alias("first_ts"), F.col(f"{last}.ts").alias("last_ts"),
                          F.lit(len(stages)).alias("n_stages"))


def unstable_levels(readings: DataFrame) -> DataFrame:
    """High, then low, then high again within 60 s, per sensor."""
    stages = [Stage("high", F.col("vc") >= 60), Stage("low", F.col("vc") < 30), Stage("high_again", F.col("vc") >= 60)]
    m = match_pattern(readings, ["id"], ["ts", "seq"], stages, ["seq", "ts"], "relaxed", Within("ts", 60))
    return select_matches(m, "unstable_level", "id", [s.name for s in stages])


def fail_then_success(events: DataFrame) -> DataFrame:
    """A failed login followed by a success within 10 s, per user."""
    stages = [Stage("fail", F.col("event_type") == "fail"), Stage("success", F.col("event_type") == "success")]
    m = match_pattern(events, ["user_id"], ["ts", "seq"], stages, ["seq", "ts"], "relaxed", Within("ts", 10))
    return select_matches(m, "fail_then_success", "user_id", [s.name for s in stages])


def create_then_pay(events: DataFrame) -> DataFrame:
    """An order creation followed by a payment within 900 s."""
    stages = [Stage("create", F.col("event_type") == "create"), Stage("pay", F.col("event_type") == "pay")]
    m = match_pattern(events, ["order_id"], ["ts", "seq"], stages, ["seq", "ts"], "relaxed", Within("ts", 900))
    return select_matches(m, "create_then_pay", "order_id", [s.name for s in stages])


def pattern_custom_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three hand-written patterns (unstable sensor level, login after failure, payment after
    creation) with per-stage conditions, relaxed contiguity, time bounds and one output builder."""
    return union_all(unstable_levels(read_table(spark, base_dir, "sensor_readings")),
                     fail_then_success(read_table(spark, base_dir, "login_events")),
                     create_then_pay(read_table(spark, base_dir, "order_events")))


ALERT_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("key", T.StringType()),
    T.StructField("started_ts", T.LongType()), T.StructField("fired_ts", T.LongType()),
    T.StructField("kind", T.StringType())])

RISE_SECONDS = 5
UNRESOLVED_SECONDS = 10


class RisingLevel(KeyedFunction):
    """Alert when a sensor's level keeps rising for ``RISE_SECONDS``."""

    def on_row(self, key, row, state, timers):
        vc = row["vc"]
        if vc is None or vc != vc:
            return ()
        last = state.get("last")
        if last is not None and vc > last and "timer" not in state:
            state["timer"] = row["ts"] + RISE_SECONDS
            state["start"] = row["ts"]
            timers.register(state["timer"])
        elif last is not None and vc <= last and "timer" in state:
            timers.delete(state.pop("timer"))
            state.pop("start", None)
        state["last"] = vc
        return ()

    def on_timer(self, key, when, state, timers):
        state.pop("timer", None)
        return [{"source": "sensor", "key": key[0], "started_ts": state.pop("start", None),
                 "fired_ts": int(when), "kind": "rising_level"}]


class UnresolvedFailure(KeyedFunction):
    """Alert when a failed login is not followed by a success in time."""

    def on_row(self, key, row, state, timers):
        if row["event_type"] == "fail" and "timer" not in state:
            state["timer"] = row["ts"] + UNRESOLVED_SECONDS
            state["start"] = row["ts"]
            timers.register(state["timer"])
        elif row["event_type"] == "success" and "timer" in state:
            timers.delete(state.pop("timer"))
            state.pop("start", None)
        return ()

    def on_timer(self, key, when, state, timers):
        state.pop("timer", None)
        return [{"source": "login", "key": str(key[0]), "started_ts": state.pop("start", None),
                 "fired_ts": int(when), "kind": "unresolved_failure"}]


def keyed_user_function(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed user code with state and event-time timers (rising sensor level for 5 s, failed login
    unresolved for 10 s)."""
    readings = read_table(spark, base_dir, "sensor_readings").select("id", "seq", "ts", "vc")
    logins = read_table(spark, base_dir, "login_events").select("user_id", "seq", "ts", "event_type")
    return union_all(
        keyed_process(readings, ["id"], ["ts", "seq"], RisingLevel(), ALERT_SCHEMA, "ts"),
        keyed_process(logins, ["user_id"], ["ts", "seq"], UnresolvedFailure(), ALERT_SCHEMA, "ts"))
