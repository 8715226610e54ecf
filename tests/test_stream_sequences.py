"""Event-time pattern streams equal their batch forms."""

import os

from pyspark.sql import functions as F

from tests.test_streaming import _land_in_pieces, _same, _stream
from tidewater.plans import logins, orders, sensors
from tidewater.schemas import LOGIN_EVENTS, ORDER_EVENTS, SENSOR_READINGS
from tidewater.sources import read_table
from tidewater.streaming.runner import run_available
from tidewater.streaming.sequences import order_status_stream, strict_pattern_stream


def _land_with_end(spark, base, table, schema, landing, end_row):
    """Land the table in arrival order, then one far-future row that moves
    the watermark past every real row."""
    _land_in_pieces(spark, base, table, "seq", landing, 3)
    spark.createDataFrame([end_row], schema).coalesce(1).write.parquet(os.path.join(landing, "piece-end"))


def test_sensor_strict_pattern_stream(spark, sf_small, tmp_path):
    landing = str(tmp_path / "landing")
    far = read_table(spark, sf_small, "sensor_readings").agg(F.max("ts")).first()[0] + 10 ** 6
    _land_with_end(spark, sf_small, "sensor_readings", SENSOR_READINGS, landing,
                   (2 ** 62, "~end", far, None, None))
    high = F.col("vc") > 30
    stream = strict_pattern_stream(_stream(spark, landing, SENSOR_READINGS), ["id"], [high, high, high],
                                   ["seq", "ts"], delay="2 hours")
    run_available(stream, str(tmp_path / "out"), str(tmp_path / "ck"))
    got = spark.read.parquet(str(tmp_path / "out")).select(
        "id", "seq1", "seq2", "seq3", F.col("ts1"), F.col("ts3"))
    _same(got, sensors.sensor_pattern_strict(spark, sf_small))


def test_login_consecutive_stream(spark, sf_small, tmp_path):
    landing = str(tmp_path / "landing")
    far = read_table(spark, sf_small, "login_events").agg(F.max("ts")).first()[0] + 10 ** 6
    _land_with_end(spark, sf_small, "login_events", LOGIN_EVENTS, landing, (2 ** 62, -1, None, "success", far))
    fail = F.col("event_type") == "fail"
    stream = strict_pattern_stream(_stream(spark, landing, LOGIN_EVENTS), ["user_id"], [fail, fail],
                                   ["seq", "ts"], delay="20 minutes", within=2)
    run_available(stream, str(tmp_path / "out"), str(tmp_path / "ck"))
    got = spark.read.parquet(str(tmp_path / "out")).select(
        "user_id", F.col("seq1").alias("first_seq"), F.col("seq2").alias("second_seq"),
        F.col("ts1").alias("first_ts"), F.col("ts2").alias("second_ts"))
    _same(got, logins.login_fail_consecutive(spark, sf_small))


def test_order_status_stream(spark, sf_small, tmp_path):
    landing = str(tmp_path / "landing")
    far = read_table(spark, sf_small, "order_events").agg(F.max("ts")).first()[0] + 10 ** 6
    _land_with_end(spark, sf_small, "order_events", ORDER_EVENTS, landing, (2 ** 62, -1, "pay", "end", far))
    stream = order_status_stream(_stream(spark, landing, ORDER_EVENTS), delay="1 minute")
    run_available(stream, str(tmp_path / "out"), str(tmp_path / "ck"))
    got = spark.read.parquet(str(tmp_path / "out")).where("order_id <> -1")
    _same(got.select("order_id", "create_seq", "create_ts", "status"), orders.order_pay_status(spark, sf_small))
    paid = got.where("status = 'paid'").select("order_id", "create_seq", "pay_seq", "create_ts", "pay_ts", "tx_id")
    _same(paid, orders.order_pay_match(spark, sf_small))


def test_lateness_stream_equals_batch_with_restart(spark, sf_small, tmp_path):
    from tidewater.streaming.lateness import tag_lateness_stream, window_counts_from
    landing = str(tmp_path / "landing")
    acc, late, ck = str(tmp_path / "acc"), str(tmp_path / "late"), str(tmp_path / "ck")
    for which in ([0, 1], [2, 3]):
        _land_in_pieces(spark, sf_small, "sensor_readings", "seq", landing, 4, which=which)
        tag_lateness_stream(_stream(spark, landing, SENSOR_READINGS), "seq", "ts", 5, 2, 2, acc, late, ck)
    got = window_counts_from(spark, acc, ["id"]).select(
        "id", F.timestamp_seconds("win_start").alias("window_start"),
        F.timestamp_seconds("win_end").alias("window_end"), "n", "n_updates")
    _same(got, sensors.sensor_window_late_updates(spark, sf_small))
    late_rows = spark.read.parquet(late).select("seq")
    _same(late_rows, sensors.sensor_late_rows(spark, sf_small).select("seq"))


def test_keyed_function_stream_equals_batch(spark, sf_small, tmp_path):
    from tidewater.operators.usercode import keyed_process
    from tidewater.plans import custom
    from tidewater.streaming.keyed import keyed_process_stream
    landing = str(tmp_path / "landing")
    far = read_table(spark, sf_small, "sensor_readings").agg(F.max("ts")).first()[0] + 10 ** 6
    _land_with_end(spark, sf_small, "sensor_readings", SENSOR_READINGS, landing,
                   (2 ** 62, "~end", far, None, None))
    stream = keyed_process_stream(_stream(spark, landing, SENSOR_READINGS), ["id"], ["id", "seq", "ts", "vc"],
                                  custom.RisingLevel(), custom.ALERT_SCHEMA, "ts", "seq", delay="2 hours")
    run_available(stream, str(tmp_path / "out"), str(tmp_path / "ck"))
    got = spark.read.parquet(str(tmp_path / "out"))
    readings = read_table(spark, sf_small, "sensor_readings").select("id", "seq", "ts", "vc")
    want = keyed_process(readings, ["id"], ["ts", "seq"], custom.RisingLevel(), custom.ALERT_SCHEMA, "ts")
    _same(got, want)


def test_order_stream_side_outputs(spark, sf_small, tmp_path):
    from tidewater.streaming.sequences import run_order_status_stream
    landing = str(tmp_path / "landing")
    far = read_table(spark, sf_small, "order_events").agg(F.max("ts")).first()[0] + 10 ** 6
    _land_with_end(spark, sf_small, "order_events", ORDER_EVENTS, landing, (2 ** 62, -1, "pay", "end", far))
    matches, timeouts = str(tmp_path / "matches"), str(tmp_path / "timeouts")
    run_order_status_stream(_stream(spark, landing, ORDER_EVENTS), matches, timeouts, str(tmp_path / "ck"),
                            delay="1 minute")
    _same(spark.read.parquet(matches).drop("batch"), orders.order_pay_match(spark, sf_small))
    _same(spark.read.parquet(timeouts).drop("batch").where("order_id <> -1"), orders.order_pay_timeout(spark, sf_small))


def test_relaxed_pattern_streams(spark, sf_small, tmp_path):
    from tidewater.streaming.sequences import relaxed_pattern_stream
    landing = str(tmp_path / "landing")
    far = read_table(spark, sf_small, "sensor_readings").agg(F.max("ts")).first()[0] + 10 ** 6
    _land_with_end(spark, sf_small, "sensor_readings", SENSOR_READINGS, landing,
                   (2 ** 62, "~end", far, 99, None))
    stream = relaxed_pattern_stream(_stream(spark, landing, SENSOR_READINGS), ["id"], F.col("vc") > 30, 3,
                                    ["seq", "ts"], delay="2 hours")
    run_available(stream, str(tmp_path / "out"), str(tmp_path / "ck"))
    got = spark.read.parquet(str(tmp_path / "out")).select("id", "seq1", "seq2", "seq3", "ts1", "ts3")
    _same(got, sensors.sensor_pattern_relaxed(spark, sf_small))

    landing2 = str(tmp_path / "landing2")
    far = read_table(spark, sf_small, "login_events").agg(F.max("ts")).first()[0] + 10 ** 6
    _land_with_end(spark, sf_small, "login_events", LOGIN_EVENTS, landing2, (2 ** 62, -1, None, "fail", far))
    stream = relaxed_pattern_stream(_stream(spark, landing2, LOGIN_EVENTS), ["user_id"],
                                    F.col("event_type") == "fail", 2, ["seq", "ts"], delay="20 minutes", within=2)
    run_available(stream, str(tmp_path / "out2"), str(tmp_path / "ck2"))
    got = spark.read.parquet(str(tmp_path / "out2")).select(
        "user_id", F.col("seq1").alias("first_seq"), F.col("seq2").alias("second_seq"),
        F.col("ts1").alias("first_ts"), F.col("ts2").alias("second_ts"))
    _same(got, logins.login_fail_relaxed(spark, sf_small))
