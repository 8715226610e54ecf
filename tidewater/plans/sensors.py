"""Water-level sensor analyses over the readings log.

Readings: ``seq`` (unique, increasing with arrival), ``id`` (compared as
stored), ``ts`` (event time, epoch seconds), ``vc`` (level, may be null) and
``ingest_time`` (the arrival clock).  Re-sent readings are separate rows.

Arrival-order analyses follow ``seq``; event-time analyses follow ``ts``
with ``seq`` breaking ties.  All keyed scans go through the skew-safe helpers
of ``operators.sequence``, so the hot sensor is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import lateness as late
from tidewater.operators.patterns import Stage, match_pattern, repeated_relaxed
from tidewater.operators.running import (count_windows, jump_alerts, running_mean,
                                         running_total, sum_changes)
from tidewater.operators.usercode import MergeableAccumulator, aggregate_with
from tidewater.operators.windows import session_aggregate, time_window_aggregate
from tidewater.sources import read_table

__all__ = ["sensor_running_total", "sensor_running_avg", "sensor_jump_alert", "sensor_count_window_sum",
           "sensor_count_window_sliding", "sensor_sum_changelog", "sensor_sum_retractions",
           "sensor_event_tumble_count", "sensor_event_sliding_count", "sensor_session_count",
           "sensor_clock_window_sum", "sensor_clock_window_count", "sensor_window_avg",
           "sensor_lateness_status", "sensor_window_late_updates", "sensor_late_rows",
           "sensor_pattern_strict", "sensor_pattern_relaxed"]

# Parameters of the analyses.
JUMP_THRESHOLD = 10
COUNT_WINDOW = 3
SLIDING_COUNT_SIZE, SLIDING_COUNT_SLIDE = 5, 2
TUMBLE_SECONDS = 5
SLIDE_SIZE_SECONDS, SLIDE_STEP_SECONDS = 6, 3
SESSION_GAP_SECONDS = 3
LATE_WINDOW, LATE_DELAY, LATE_LATENESS = 5, 2, 2
PATTERN_LEVEL = 30


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sensor readings log."""
    return read_table(spark, base_dir, "sensor_readings")


# -- arrival-order running results -------------------------------------------

def sensor_running_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running level total per sensor in arrival order (skew-safe prefix scan)."""
    res = running_total(readings(spark, base_dir), ["id"], ["seq"], "vc", out="vc_total")
    return res.select("seq", "id", "ts", "vc", "vc_total")


def sensor_running_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running mean level per sensor from (sum, count)."""
    res = running_mean(readings(spark, base_dir), ["id"], ["seq"], "vc", out="vc_avg")
    return res.select("seq", "id", "vc", "vc_avg")


def sensor_jump_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert on a level jump of more than 10 from the previous non-null reading."""
    res = jump_alerts(readings(spark, base_dir), ["id"], ["seq"], "vc", JUMP_THRESHOLD)
    return res.select("seq", "id", "ts", "vc", F.col("prev_vc").cast("int").alias("prev_vc"),
                      F.col("diff").cast("int").alias("diff"))


def _count_window(spark, base_dir, size, slide):
    res = count_windows(readings(spark, base_dir), ["id"], "seq", "vc", size, slide)
    return res.select("id", "last_seq", "n", F.col("value_sum").cast("long").alias("vc_sum"))


def sensor_count_window_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sums of every 3 consecutive readings per sensor."""
    return _count_window(spark, base_dir, COUNT_WINDOW, None)


def sensor_count_window_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of the last 5 readings on every 2nd reading per sensor."""
    return _count_window(spark, base_dir, SLIDING_COUNT_SIZE, SLIDING_COUNT_SLIDE)


def _changes(spark, base_dir):
    return sum_changes(readings(spark, base_dir), ["id"], "seq", "vc")


def sensor_sum_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-sensor sum as +I/-U/+U change records."""
    return _changes(spark, base_dir).select("seq", "ord", "op", "id", F.col("value_sum").alias("vc_sum"))


def sensor_sum_retractions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-sensor sum as add/retract records."""
    return _changes(spark, base_dir).select("seq", "ord", "is_add", "id", F.col("value_sum").alias("vc_sum"))


# -- event-time and clock windows --------------------------------------------

def sensor_event_tumble_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """5 s event-time window counts and sums per sensor."""
    return time_window_aggregate(readings(spark, base_dir), ["id"], F.timestamp_seconds("ts"),
                                 f"{TUMBLE_SECONDS} seconds",
                                 {"n": F.count(F.lit(1)), "vc_sum": F.sum(F.col("vc").cast("long"))})


def sensor_event_sliding_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """6 s windows sliding by 3 s per sensor."""
    return time_window_aggregate(readings(spark, base_dir), ["id"], F.timestamp_seconds("ts"),
                                 f"{SLIDE_SIZE_SECONDS} seconds", {"n": F.count(F.lit(1))},
                                 slide=f"{SLIDE_STEP_SECONDS} seconds")


def sensor_session_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """3 s gap sessions per sensor."""
    res = session_aggregate(readings(spark, base_dir), ["id"], "ts", SESSION_GAP_SECONDS, "seq",
                            {"n": F.count(F.lit(1)), "vc_min": F.min("vc"), "vc_max": F.max("vc")})
    return res.select("id", F.timestamp_seconds("session_first").alias("session_start"),
                      F.timestamp_seconds(F.col("session_last") + SESSION_GAP_SECONDS).alias("session_end"),
                      "n", "vc_min", "vc_max")


def sensor_clock_window_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windows of the arrival clock; sum and count fold incrementally
    (partial aggregates per task, merged after the shuffle)."""
    return time_window_aggregate(readings(spark, base_dir), ["id"], F.col("ingest_time"), "5 seconds",
                                 {"n": F.count(F.lit(1)),
                                  "vc_sum": F.coalesce(F.sum(F.col("vc").cast("long")), F.lit(0).cast("long"))})


def sensor_clock_window_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """10 s arrival-clock windows with bounds."""
    return time_window_aggregate(readings(spark, base_dir), ["id"], F.col("ingest_time"), "10 seconds",
                                 {"n": F.count(F.lit(1))})


# Mean as a user aggregate: (sum, count) accumulators merged by addition.
MEAN_ACCUMULATOR = MergeableAccumulator(
    fold=lambda values: values.agg(vc_sum="sum", vc_n="count"),
    merge=lambda accs: accs.sum(),
    result=lambda accs: (accs["vc_sum"] / accs["vc_n"]).where(accs["vc_n"] > 0),
    acc_fields=["vc_sum", "vc_n"],
)


def sensor_window_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """5 s window mean through a user mergeable accumulator."""
    win = F.window(F.timestamp_seconds("ts"), f"{TUMBLE_SECONDS} seconds")
    rows = readings(spark, base_dir).select(
        "id", win.start.alias("window_start"), win.end.alias("window_end"), F.col("vc").cast("double").alias("vc"))
    return aggregate_with(rows, ["id", "window_start", "window_end"], "vc", MEAN_ACCUMULATOR,
                          T.DoubleType(), out="vc_avg")


# -- lateness -------------------------------------------------------------------

def classified(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading with its lateness status and window."""
    return late.classify_lateness(readings(spark, base_dir), "seq", "ts", LATE_WINDOW, LATE_DELAY, LATE_LATENESS)


def sensor_lateness_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """On_time / late_ok / too_late per reading."""
    return classified(spark, base_dir).select("seq", "id", "ts", "status")


def sensor_window_late_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window counts with allowed lateness and re-emission counts."""
    res = late.late_window_counts(classified(spark, base_dir), ["id"])
    return res.select("id", F.timestamp_seconds("win_start").alias("window_start"),
                      F.timestamp_seconds("win_end").alias("window_end"), "n", "n_updates")


def sensor_late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side output of readings too late for their window."""
    res = classified(spark, base_dir).where(F.col("status") == late.TOO_LATE)
    return res.select("seq", "id", "ts", "vc", F.timestamp_seconds("win_start").alias("window_start"),
                      F.timestamp_seconds("wm").alias("wm"))


# -- patterns ---------------------------------------------------------------------

def _pattern_out(matches: DataFrame, names: list[str]) -> DataFrame:
    a, b, c = names
    return matches.select("id", F.col(f"{a}.seq").alias("seq1"), F.col(f"{b}.seq").alias("seq2"),
                          F.col(f"{c}.seq").alias("seq3"), F.col(f"{a}.ts").alias("ts1"),
                          F.col(f"{c}.ts").alias("ts3"))


def sensor_pattern_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three consecutive readings above 30."""
    high = F.col("vc") > PATTERN_LEVEL
    stages = [Stage("first", high), Stage("second", high), Stage("third", high)]
    m = match_pattern(readings(spark, base_dir), ["id"], ["ts", "seq"], stages, ["seq", "ts"], "strict")
    return _pattern_out(m, ["first", "second", "third"])


def sensor_pattern_relaxed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three readings above 30 with others between."""
    m = repeated_relaxed(readings(spark, base_dir), ["id"], ["ts", "seq"], F.col("vc") > PATTERN_LEVEL, 3,
                         ["seq", "ts"], names=["first", "second", "third"])
    return _pattern_out(m, ["first", "second", "third"])


# -- results stated in SQL (DuckDB dialect) -------------------------------------------

SENSOR_RUNNING_TOTAL_SQL = """
SELECT seq, id, ts, vc,
       CAST(coalesce(sum(vc) OVER (PARTITION BY id ORDER BY seq), 0) AS BIGINT) AS vc_total
FROM sensor_readings
"""
SENSOR_RUNNING_AVG_SQL = """
SELECT seq, id, vc, avg(vc) OVER (PARTITION BY id ORDER BY seq) AS vc_avg FROM sensor_readings
"""
SENSOR_JUMP_ALERT_SQL = """
WITH p AS (SELECT seq, id, ts, vc, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS prev_vc
           FROM sensor_readings WHERE vc IS NOT NULL)
SELECT seq, id, ts, vc, prev_vc, CAST(vc - prev_vc AS INTEGER) AS diff FROM p WHERE abs(vc - prev_vc) > 10
"""
SENSOR_COUNT_WINDOW_SUM_SQL = """
WITH r AS (SELECT id, seq, coalesce(vc, 0) AS v,
                  row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM sensor_readings),
     g AS (SELECT id, (rn - 1) // 3 AS k, max(seq) AS last_seq, count(*) AS n, sum(v) AS s FROM r GROUP BY ALL)
SELECT id, last_seq, CAST(n AS INTEGER) AS n, CAST(s AS BIGINT) AS vc_sum FROM g WHERE n = 3
"""
SENSOR_COUNT_WINDOW_SLIDING_SQL = """
WITH r AS (SELECT id, seq, row_number() OVER w AS rn,
                  sum(coalesce(vc, 0)) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s
           FROM sensor_readings WINDOW w AS (PARTITION BY id ORDER BY seq))
SELECT id, seq AS last_seq, CAST(least(rn, 5) AS INTEGER) AS n, CAST(s AS BIGINT) AS vc_sum
FROM r WHERE rn % 2 = 0
"""
_CHANGES = """
WITH r AS (SELECT seq, id, coalesce(vc, 0) AS v, row_number() OVER w AS rn,
                  sum(coalesce(vc, 0)) OVER w AS new_sum
           FROM sensor_readings WINDOW w AS (PARTITION BY id ORDER BY seq)),
     c AS (SELECT seq, 1 AS ord, '+I' AS op, id, new_sum AS s FROM r WHERE rn = 1
           UNION ALL SELECT seq, 1, '-U', id, new_sum - v FROM r WHERE rn > 1 AND v <> 0
           UNION ALL SELECT seq, 2, '+U', id, new_sum FROM r WHERE rn > 1 AND v <> 0)
"""
SENSOR_SUM_CHANGELOG_SQL = _CHANGES + """
SELECT seq, CAST(ord AS INTEGER) AS ord, op, id, CAST(s AS BIGINT) AS vc_sum FROM c
"""
SENSOR_SUM_RETRACTIONS_SQL = _CHANGES + """
SELECT seq, CAST(ord AS INTEGER) AS ord, op LIKE '+%' AS is_add, id, CAST(s AS BIGINT) AS vc_sum FROM c
"""
SENSOR_EVENT_TUMBLE_COUNT_SQL = """
SELECT id, make_timestamp((ts - ts % 5) * 1000000) AS window_start,
       make_timestamp((ts - ts % 5 + 5) * 1000000) AS window_end,
       count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM sensor_readings GROUP BY ALL
"""
SENSOR_EVENT_SLIDING_COUNT_SQL = """
WITH w AS (SELECT id, ts - ts % 3 AS s FROM sensor_readings
           UNION ALL SELECT id, ts - ts % 3 - 3 FROM sensor_readings)
SELECT id, make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 6) * 1000000) AS window_end,
       count(*) AS n
FROM w GROUP BY ALL
"""
SENSOR_SESSION_COUNT_SQL = """
WITH o AS (SELECT id, ts, vc, lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS p, seq FROM sensor_readings),
     f AS (SELECT *, sum(CASE WHEN p IS NULL OR ts - p > 3 THEN 1 ELSE 0 END)
                        OVER (PARTITION BY id ORDER BY ts, seq) AS sid FROM o)
SELECT id, make_timestamp(min(ts) * 1000000) AS session_start,
       make_timestamp((max(ts) + 3) * 1000000) AS session_end,
       count(*) AS n, min(vc) AS vc_min, max(vc) AS vc_max
FROM f GROUP BY id, sid
"""
_CLOCK = "epoch_us(ingest_time)"
SENSOR_CLOCK_WINDOW_SUM_SQL = f"""
SELECT id, make_timestamp({_CLOCK} - {_CLOCK} % 5000000) AS window_start,
       make_timestamp({_CLOCK} - {_CLOCK} % 5000000 + 5000000) AS window_end,
       count(*) AS n, CAST(coalesce(sum(vc), 0) AS BIGINT) AS vc_sum
FROM sensor_readings GROUP BY ALL
"""
SENSOR_CLOCK_WINDOW_COUNT_SQL = f"""
SELECT id, make_timestamp({_CLOCK} - {_CLOCK} % 10000000) AS window_start,
       make_timestamp({_CLOCK} - {_CLOCK} % 10000000 + 10000000) AS window_end, count(*) AS n
FROM sensor_readings GROUP BY ALL
"""
SENSOR_WINDOW_AVG_SQL = """
SELECT id, make_timestamp((ts - ts % 5) * 1000000) AS window_start,
       make_timestamp((ts - ts % 5 + 5) * 1000000) AS window_end, avg(vc) AS vc_avg
FROM sensor_readings GROUP BY ALL
"""
_LATENESS = """
WITH s AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
           FROM sensor_readings),
     c AS (SELECT *, ts - ts % 5 AS ws, ts - ts % 5 + 5 AS we, mb - 2 AS wm,
                  CASE WHEN mb IS NULL OR ts - ts % 5 + 5 > mb - 2 THEN 'on_time'
                       WHEN mb - 2 < ts - ts % 5 + 5 + 2 THEN 'late_ok' ELSE 'too_late' END AS status
           FROM s)
"""
SENSOR_LATENESS_STATUS_SQL = _LATENESS + "SELECT seq, id, ts, status FROM c"
SENSOR_WINDOW_LATE_UPDATES_SQL = _LATENESS + """
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp(we * 1000000) AS window_end,
       count(*) AS n, count(*) FILTER (WHERE status = 'late_ok') AS n_updates
FROM c WHERE status <> 'too_late' GROUP BY ALL
"""
SENSOR_LATE_ROWS_SQL = _LATENESS + """
SELECT seq, id, ts, vc, make_timestamp(ws * 1000000) AS window_start, make_timestamp(wm * 1000000) AS wm
FROM c WHERE status = 'too_late'
"""
SENSOR_PATTERN_STRICT_SQL = """
WITH o AS (SELECT id, seq, ts, vc, lead(seq, 1) OVER w AS s2, lead(seq, 2) OVER w AS s3,
                  lead(vc, 1) OVER w AS v2, lead(vc, 2) OVER w AS v3, lead(ts, 2) OVER w AS t3
           FROM sensor_readings WINDOW w AS (PARTITION BY id ORDER BY ts, seq))
SELECT id, seq AS seq1, s2 AS seq2, s3 AS seq3, ts AS ts1, t3 AS ts3 FROM o
WHERE vc > 30 AND v2 > 30 AND v3 > 30
"""
SENSOR_PATTERN_RELAXED_SQL = """
WITH o AS (SELECT id, seq, ts, lead(seq, 1) OVER w AS s2, lead(seq, 2) OVER w AS s3, lead(ts, 2) OVER w AS t3
           FROM sensor_readings WHERE vc > 30 WINDOW w AS (PARTITION BY id ORDER BY ts, seq))
SELECT id, seq AS seq1, s2 AS seq2, s3 AS seq3, ts AS ts1, t3 AS ts3 FROM o WHERE s3 IS NOT NULL
"""
