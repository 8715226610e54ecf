import pytest

from tests.oracle import assert_same
from tidewater.plans import sensors as s

CASES = [
    (s.sensor_running_total, s.SENSOR_RUNNING_TOTAL_SQL),
    (s.sensor_running_avg, s.SENSOR_RUNNING_AVG_SQL),
    (s.sensor_jump_alert, s.SENSOR_JUMP_ALERT_SQL),
    (s.sensor_count_window_sum, s.SENSOR_COUNT_WINDOW_SUM_SQL),
    (s.sensor_count_window_sliding, s.SENSOR_COUNT_WINDOW_SLIDING_SQL),
    (s.sensor_sum_changelog, s.SENSOR_SUM_CHANGELOG_SQL),
    (s.sensor_sum_retractions, s.SENSOR_SUM_RETRACTIONS_SQL),
    (s.sensor_event_tumble_count, s.SENSOR_EVENT_TUMBLE_COUNT_SQL),
    (s.sensor_event_sliding_count, s.SENSOR_EVENT_SLIDING_COUNT_SQL),
    (s.sensor_session_count, s.SENSOR_SESSION_COUNT_SQL),
    (s.sensor_clock_window_sum, s.SENSOR_CLOCK_WINDOW_SUM_SQL),
    (s.sensor_clock_window_count, s.SENSOR_CLOCK_WINDOW_COUNT_SQL),
    (s.sensor_window_avg, s.SENSOR_WINDOW_AVG_SQL),
    (s.sensor_lateness_status, s.SENSOR_LATENESS_STATUS_SQL),
    (s.sensor_window_late_updates, s.SENSOR_WINDOW_LATE_UPDATES_SQL),
    (s.sensor_late_rows, s.SENSOR_LATE_ROWS_SQL),
    (s.sensor_pattern_strict, s.SENSOR_PATTERN_STRICT_SQL),
    (s.sensor_pattern_relaxed, s.SENSOR_PATTERN_RELAXED_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, fn, sql):
    assert_same(fn(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


def test_forced_split_matches_plain_windows(spark, sf_mid):
    """Split the hot sensors into chunks and check every scan still matches."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from tidewater.operators.sequence import SplitOptions, running_aggregates, with_neighbors
    df = s.readings(spark, sf_mid)
    opts = SplitOptions(hot_keys=[("sensor_1",), ("sensor_2",), ("sensor_3",)], sample_fraction=1.0)
    w = Window.partitionBy("id").orderBy("seq")
    got = running_aggregates(df, ["id"], ["seq"], {"t": ("sum", F.col("vc")), "m": ("max", F.col("ts"))}, opts=opts)
    want = df.select("seq", F.sum("vc").over(w).alias("t"), F.max("ts").over(w).alias("m"))
    assert got.select("seq", "t", "m").exceptAll(want).count() == 0
    nb = with_neighbors(df, ["id"], ["ts", "seq"], ["seq"], [1, 2, -1, -2], opts=opts)
    w2 = Window.partitionBy("id").orderBy("ts", "seq")
    ref = df.select("seq", *[F.lead("seq", n).over(w2).alias(f"next{n}_seq") for n in (1, 2)],
                    *[F.lag("seq", n).over(w2).alias(f"prev{n}_seq") for n in (1, 2)])
    cols = ["seq", "next1_seq", "next2_seq", "prev1_seq", "prev2_seq"]
    assert nb.select(*cols).exceptAll(ref.select(*cols)).count() == 0
    glob = running_aggregates(df, [], ["seq"], {"m": ("max", F.col("ts"))}, inclusive=False,
                              opts=SplitOptions(hot_keys=[], sample_fraction=1.0))
    ref3 = df.select("seq", F.max("ts").over(Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)).alias("m"))
    assert glob.select("seq", "m").exceptAll(ref3).count() == 0


def test_forced_split_sessions_match_sql(spark, sf_mid):
    """Sessions with the hot sensors cut into ranges shared by both scans."""
    from pyspark.sql import functions as F
    from tests.oracle import duck, rows_of
    from tidewater.operators.sequence import SplitOptions
    from tidewater.operators.windows import session_aggregate
    opts = SplitOptions(hot_keys=[("sensor_1",), ("sensor_2",)], sample_fraction=1.0, pieces_per_partition=8)
    res = session_aggregate(s.readings(spark, sf_mid), ["id"], "ts", 3, "seq",
                            {"n": F.count(F.lit(1)), "vc_min": F.min("vc"), "vc_max": F.max("vc")}, opts=opts)
    got = res.select("id", F.timestamp_seconds("session_first").alias("session_start"),
                     F.timestamp_seconds(F.col("session_last") + 3).alias("session_end"), "n", "vc_min", "vc_max")
    assert rows_of(got.toPandas()) == rows_of(duck(sf_mid, s.SENSOR_SESSION_COUNT_SQL))
