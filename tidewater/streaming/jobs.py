"""Stream forms of the arrival-order analyses.

Each function takes a streaming frame and returns an append-only streaming
frame with the same rows as the batch analysis of the same name, given that
each key's rows arrive in increasing arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import words_of_lines
from tidewater.streaming.processors import previous_row, running_scan


def sensor_running_total_stream(readings: DataFrame) -> DataFrame:
    """Running level total per sensor on a stream."""
    res = running_scan(readings.select("seq", "id", "ts", "vc"), ["id"], ["seq"], "vc")
    return res.select("seq", "id", "ts", "vc", F.col("run_total").alias("vc_total"))


def sensor_running_avg_stream(readings: DataFrame) -> DataFrame:
    """Running mean level per sensor on a stream."""
    res = running_scan(readings.select("seq", "id", "vc"), ["id"], ["seq"], "vc")
    avg = F.when(F.col("run_values") > 0, F.col("run_total").cast("double") / F.col("run_values"))
    return res.select("seq", "id", "vc", avg.alias("vc_avg"))


def sensor_sum_changelog_stream(readings: DataFrame) -> DataFrame:
    """Per-sensor sum as +I/-U/+U change records on a stream."""
    res = running_scan(readings.select("seq", "id", "vc"), ["id"], ["seq"], "vc")
    new, v = F.col("run_total"), F.coalesce(F.col("vc").cast("long"), F.lit(0))
    recs = (F.when(F.col("run_rows") == 1, F.array(F.struct(F.lit(1).alias("ord"), F.lit("+I").alias("op"), new.alias("s"))))
            .when(v != 0, F.array(F.struct(F.lit(1).alias("ord"), F.lit("-U").alias("op"), (new - v).alias("s")),
                                  F.struct(F.lit(2).alias("ord"), F.lit("+U").alias("op"), new.alias("s"))))
            .otherwise(F.array().cast("array<struct<ord:int,op:string,s:bigint>>")))
    out = res.select("seq", "id", F.explode(recs).alias("r"))
    return out.select("seq", F.col("r.ord").cast("int").alias("ord"), F.col("r.op").alias("op"), "id",
                      F.col("r.s").alias("vc_sum"))


def sensor_jump_alert_stream(readings: DataFrame, threshold: int = 10) -> DataFrame:
    """Level jumps above ``threshold`` from the previous non-null reading, on a stream."""
    present = readings.where(F.col("vc").isNotNull()).select("seq", "id", "ts", "vc")
    res = previous_row(present, ["id"], ["seq"], ["vc"])
    diff = F.col("vc") - F.col("prev_vc")
    return res.where(F.abs(diff) > threshold).select("seq", "id", "ts", "vc", "prev_vc", diff.cast("int").alias("diff"))


def login_fail_arrival_stream(events: DataFrame, bound: int = 2) -> DataFrame:
    """Arrival-order failure after a failure within ``bound`` seconds, on a stream."""
    res = previous_row(events.select("seq", "user_id", "event_type", "ts"), ["user_id"], ["seq"],
                       ["event_type", "ts", "seq"])
    hit = ((F.col("event_type") == "fail") & (F.col("prev_event_type") == "fail")
           & (F.col("ts") - F.col("prev_ts") <= bound))
    return res.where(hit).select("user_id", F.col("prev_seq").alias("first_seq"), F.col("seq").alias("second_seq"),
                                 F.col("prev_ts").alias("first_ts"), F.col("ts").alias("second_ts"))


def word_count_running_stream(lines: DataFrame, prefix: str = "landing/words/") -> DataFrame:
    """Every word occurrence with its word's count so far, on a stream."""
    words = words_of_lines(lines.where(F.col("path").startswith(prefix)), keep=("line_id", "arrived_at"))
    res = running_scan(words, ["word"], ["arrived_at", "line_id", "pos"], None)
    return res.select("line_id", "pos", "word", F.col("run_rows").alias("n"))


def unique_visitors_stream(behavior: DataFrame) -> DataFrame:
    """Distinct page-view users so far; the state keeps one row per user seen
    (as an exact count must).  Run in complete or update mode."""
    users = behavior.where(F.col("behavior") == "pv").select("user_id").dropDuplicates(["user_id"])
    return users.agg(F.count(F.lit(1)).alias("uv"))


def sensor_count_window_stream(readings: DataFrame, size: int = 3, slide: int | None = None) -> DataFrame:
    """Count windows of readings per sensor, on a stream."""
    from tidewater.streaming.processors import count_windows_stream
    res = count_windows_stream(readings, ["id"], "seq", "vc", size, slide)
    return res.select("id", "last_seq", "n", F.col("value_sum").alias("vc_sum"))


def sensor_sum_retractions_stream(readings: DataFrame) -> DataFrame:
    """The changelog as add (``is_add``) and retract records."""
    changes = sensor_sum_changelog_stream(readings)
    return changes.select("seq", "ord", F.col("op").startswith("+").alias("is_add"), "id", "vc_sum")
