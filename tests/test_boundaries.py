"""Small hand-built cases that pin down each semantic boundary."""

from pyspark.sql import functions as F

from tidewater.operators import lateness, running, windows
from tidewater.operators.patterns import Stage, match_pattern, next_event_status, repeated_relaxed
from tidewater.plans import logins


def frame(spark, ts=None, values=None, key="k"):
    n = len(ts or values)
    ts = ts or list(range(n))
    values = values or [0] * n
    return spark.createDataFrame([(key, i + 1, t, v) for i, (t, v) in enumerate(zip(ts, values))],
                                 "id string, seq long, ts long, vc int")


def test_tumbling_window_is_half_open(spark):
    res = windows.time_window_aggregate(frame(spark, ts=[0, 4, 5]), ["id"], F.timestamp_seconds("ts"),
                                        "5 seconds", {"n": F.count(F.lit(1))})
    got = sorted((r["window_start"].timestamp(), r["n"]) for r in res.collect())
    assert got == [(0, 2), (5, 1)]


def test_sliding_window_puts_each_row_in_two(spark):
    res = windows.time_window_aggregate(frame(spark, ts=[1, 4, 8]), ["id"], F.timestamp_seconds("ts"),
                                        "6 seconds", {"n": F.count(F.lit(1))}, slide="3 seconds")
    got = sorted((int(r["window_start"].timestamp()), r["n"]) for r in res.collect())
    assert got == [(-3, 1), (0, 2), (3, 2), (6, 1)]


def test_sessions_merge_rows_exactly_one_gap_apart(spark):
    res = windows.session_aggregate(frame(spark, ts=[1, 4, 8]), ["id"], "ts", 3, "seq", {"n": F.count(F.lit(1))})
    got = sorted((r["session_first"], r["session_last"] + 3, r["n"]) for r in res.collect())
    assert got == [(1, 7, 2), (8, 11, 1)]


def test_count_windows(spark):
    tumble = running.count_windows(frame(spark, values=list(range(1, 8))), ["id"], "seq", "vc", 3)
    assert sorted(r["value_sum"] for r in tumble.collect()) == [6, 15]
    slide = running.count_windows(frame(spark, values=list(range(1, 9))), ["id"], "seq", "vc", 5, 2)
    got = sorted((r["last_seq"], r["n"], r["value_sum"]) for r in slide.collect())
    assert got == [(2, 2, 3), (4, 4, 10), (6, 5, 20), (8, 5, 30)]


def test_lateness_classes(spark):
    res = lateness.classify_lateness(frame(spark, ts=[1, 7, 2, 9, 3]), "seq", "ts", 5, 2, 2)
    got = {r["ts"]: r["status"] for r in res.collect()}
    assert got == {1: "on_time", 7: "on_time", 2: "late_ok", 9: "on_time", 3: "too_late"}


def test_running_mean_and_distinct(spark):
    res = running.running_mean(frame(spark, values=[10, 20, 60]), ["id"], ["seq"], "vc", out="m")
    assert [r["m"] for r in res.orderBy("seq").collect()] == [10.0, 15.0, 30.0]
    users = spark.createDataFrame([("k", i + 1, u) for i, u in enumerate("abac")], "id string, seq long, u string")
    res = running.running_distinct(users, ["id"], ["seq"], "u", out="d")
    assert [r["d"] for r in res.orderBy("seq").collect()] == [1, 2, 2, 3]


def test_jump_alerts_skip_first_and_nulls(spark):
    df = spark.createDataFrame([("k", 1, 0, 50), ("k", 2, 0, None), ("k", 3, 0, 60), ("k", 4, 0, 71), ("k", 5, 0, 55)],
                               "id string, seq long, ts long, vc int")
    res = running.jump_alerts(df, ["id"], ["seq"], "vc", 10)
    assert sorted(r["vc"] for r in res.collect()) == [55, 71]


def test_strict_and_relaxed_three_above_30(spark):
    df = frame(spark, values=[31, 32, 30, 33, 34, 35])
    high = F.col("vc") > 30
    strict = match_pattern(df, ["id"], ["ts", "seq"], [Stage("a", high), Stage("b", high), Stage("c", high)],
                           ["seq"], "strict")
    relaxed = repeated_relaxed(df, ["id"], ["ts", "seq"], high, 3, ["seq"])
    assert strict.count() == 1 and relaxed.count() == 3


def _logins(spark, events):
    # Made-up sign-in events of one user for the test.
    return spark.createDataFrame([(7, i + 1, e, t) for i, (e, t) in enumerate(events)],
                                 "user_id long, seq long, event_type string, ts long")


def test_three_failure_checks_differ(spark):
    cases = {
        (("fail", 0), ("success", 1), ("fail", 1)): (0, 1, 0),
        (("fail", 0), ("fail", 2)): (0, 0, 1),
        (("fail", 10), ("fail", 1)): (0, 0, 1),
    }
    for events, want in cases.items():
        df = _logins(spark, events)
        got = (logins.consecutive_failures(df).count(), logins.relaxed_failures(df).count(),
               logins.arrival_failures(df).count())
        assert got == want, (events, got)


def test_order_next_event_status(spark):
    cases = {(("pay", 899),): "matched", (("pay", 900),): "timeout", (): "timeout", (("create", 5),): "broken"}
    for tail, want in cases.items():
        rows = [(1, 1, "create", 0)] + [(1, i + 2, e, t) for i, (e, t) in enumerate(tail)]
        df = spark.createDataFrame(rows, "order_id long, seq long, event_type string, ts long")
        res = next_event_status(df, ["order_id"], ["ts", "seq"], F.col("event_type") == "create",
                                F.col("event_type") == "pay", "ts", 900, ["seq"])
        assert res.where("seq = 1").first()["status"] == want


def test_changelog_skips_unchanged_sums(spark):
    res = running.sum_changes(frame(spark, values=[10, 0, 5]), ["id"], "seq", "vc")
    got = [(r["op"], r["value_sum"]) for r in res.orderBy("seq", "ord").collect()]
    assert got == [("+I", 10), ("-U", 10), ("+U", 15)]
