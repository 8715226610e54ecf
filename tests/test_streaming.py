"""Streams equal batches, whatever the micro-batch cuts, and across restarts."""

import os

import pytest
from pyspark.sql import functions as F

from tidewater.plans import files as file_plans
from tidewater.plans import logins, sensors
from tidewater.schemas import FILE_LINES, LOGIN_EVENTS, SENSOR_READINGS
from tidewater.sources import read_table
from tidewater.streaming import jobs
from tidewater.streaming.runner import run_available


def _land_in_pieces(spark, base, table, order, folder, pieces, which=None):
    """Copy a table into ``pieces`` files landed one after another, in order."""
    df = read_table(spark, base, table)
    bounds = df.approxQuantile(order, [i / pieces for i in range(1, pieces)], 0.0)
    edges = [None] + bounds + [None]
    for i in which if which is not None else range(pieces):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(order) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(order) <= edges[i + 1])
        part.coalesce(1).write.parquet(os.path.join(folder, f"piece-{i:03d}"))


def _stream(spark, folder, schema, max_files=1):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files))
            .option("recursiveFileLookup", "true").parquet(folder))


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


CASES = [
    ("sensor_readings", "seq", SENSOR_READINGS, jobs.sensor_running_total_stream, sensors.sensor_running_total),
    ("sensor_readings", "seq", SENSOR_READINGS, jobs.sensor_running_avg_stream, sensors.sensor_running_avg),
    ("sensor_readings", "seq", SENSOR_READINGS, jobs.sensor_sum_changelog_stream, sensors.sensor_sum_changelog),
    ("sensor_readings", "seq", SENSOR_READINGS, jobs.sensor_jump_alert_stream, sensors.sensor_jump_alert),
    ("login_events", "seq", LOGIN_EVENTS, jobs.login_fail_arrival_stream, logins.login_fail_arrival),
    ("file_lines", "line_id", FILE_LINES, jobs.word_count_running_stream, file_plans.word_count_running),
]


@pytest.mark.parametrize("table,order,schema,stream_fn,batch_fn", CASES, ids=[c[3].__name__ for c in CASES])
def test_stream_equals_batch_with_restart(spark, sf_small, tmp_path, table, order, schema, stream_fn, batch_fn):
    landing = str(tmp_path / "landing")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    # First run sees two pieces; the restart sees the two landed after it.
    _land_in_pieces(spark, sf_small, table, order, landing, 4, which=[0, 1])
    run_available(stream_fn(_stream(spark, landing, schema)), out, ck)
    _land_in_pieces(spark, sf_small, table, order, landing, 4, which=[2, 3])
    run_available(stream_fn(_stream(spark, landing, schema)), out, ck)
    _same(spark.read.parquet(out), batch_fn(spark, sf_small))


def test_unique_visitors_stream(spark, sf_small, tmp_path):
    from tidewater.plans import traffic
    from tidewater.schemas import USER_BEHAVIOR
    landing = str(tmp_path / "landing")
    _land_in_pieces(spark, sf_small, "user_behavior", "ts", landing, 3)
    q = (jobs.unique_visitors_stream(_stream(spark, landing, USER_BEHAVIOR))
         .writeStream.outputMode("complete").format("memory").queryName("uv_stream")
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.sql("SELECT uv FROM uv_stream").collect()[-1]["uv"]
    assert got == traffic.unique_visitors(spark, sf_small).first()["uv"]


def test_same_function_on_stream_and_batch(spark, sf_small, tmp_path):
    from tidewater.plans import ads
    from tidewater.schemas import AD_CLICKS
    landing = str(tmp_path / "landing")
    _land_in_pieces(spark, sf_small, "ad_clicks", "ts", landing, 3)
    q = (ads.clicks_by_province(_stream(spark, landing, AD_CLICKS)).writeStream.outputMode("complete")
         .format("memory").queryName("clicks_stream").option("checkpointLocation", str(tmp_path / "ck"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    _same(spark.sql("SELECT * FROM clicks_stream"), ads.ad_clicks_by_province(spark, sf_small))


def test_event_time_windows_on_stream_with_watermark(spark, sf_small, tmp_path):
    """Append mode emits a window once the watermark passes its end; a final
    far-future row closes the last windows."""
    from tidewater.operators.windows import time_window_aggregate
    landing = str(tmp_path / "landing")
    _land_in_pieces(spark, sf_small, "sensor_readings", "seq", landing, 3)
    far = read_table(spark, sf_small, "sensor_readings").agg(F.max("ts")).first()[0] + 10 ** 6
    spark.createDataFrame([(2 ** 62, "~end", far, None, None)], SENSOR_READINGS).coalesce(1) \
        .write.parquet(os.path.join(landing, "piece-end"))
    stream = _stream(spark, landing, SENSOR_READINGS).withColumn("rt", F.timestamp_seconds("ts")) \
        .withWatermark("rt", "2 hours")
    res = time_window_aggregate(stream, ["id"], F.col("rt"), "5 seconds",
                                {"n": F.count(F.lit(1)), "vc_sum": F.sum(F.col("vc").cast("long"))})
    run_available(res, str(tmp_path / "out"), str(tmp_path / "ck"))
    got = spark.read.parquet(str(tmp_path / "out")).where("id <> '~end'")
    _same(got, sensors.sensor_event_tumble_count(spark, sf_small))


def test_count_windows_stream_equals_batch(spark, sf_small, tmp_path):
    landing = str(tmp_path / "landing")
    _land_in_pieces(spark, sf_small, "sensor_readings", "seq", landing, 3)
    for name, size, slide, batch_fn in [("tumble", 3, None, sensors.sensor_count_window_sum),
                                        ("slide", 5, 2, sensors.sensor_count_window_sliding)]:
        out, ck = str(tmp_path / f"out-{name}"), str(tmp_path / f"ck-{name}")
        run_available(jobs.sensor_count_window_stream(_stream(spark, landing, SENSOR_READINGS), size, slide), out, ck)
        _same(spark.read.parquet(out), batch_fn(spark, sf_small))


def test_session_windows_on_stream(spark, sf_small, tmp_path):
    from tidewater.operators.windows import session_aggregate_stream
    landing = str(tmp_path / "landing")
    _land_in_pieces(spark, sf_small, "sensor_readings", "seq", landing, 3)
    far = read_table(spark, sf_small, "sensor_readings").agg(F.max("ts")).first()[0] + 10 ** 6
    spark.createDataFrame([(2 ** 62, "~end", far, None, None)], SENSOR_READINGS).coalesce(1) \
        .write.parquet(os.path.join(landing, "piece-end"))
    stream = _stream(spark, landing, SENSOR_READINGS).withColumn("rt", F.timestamp_seconds("ts")) \
        .withWatermark("rt", "2 hours")
    res = session_aggregate_stream(stream, ["id"], F.col("rt"), "3 seconds",
                                   {"n": F.count(F.lit(1)), "vc_min": F.min("vc"), "vc_max": F.max("vc")})
    run_available(res, str(tmp_path / "out"), str(tmp_path / "ck"))
    got = spark.read.parquet(str(tmp_path / "out")).where("id <> '~end'")
    _same(got, sensors.sensor_session_count(spark, sf_small))


def test_landing_stream_picks_up_new_files_once(spark, sf_small, tmp_path):
    from tidewater.plans import sensor_tables
    landing, sink, ck = str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "ck")
    _land_in_pieces(spark, sf_small, "file_lines", "line_id", landing, 3, which=[0])
    sensor_tables.land_lines(spark, landing, sink, ck, landing_folder=True)
    _land_in_pieces(spark, sf_small, "file_lines", "line_id", landing, 3, which=[1, 2])
    sensor_tables.land_lines(spark, landing, sink, ck, landing_folder=True)
    sensor_tables.land_lines(spark, landing, sink, ck, landing_folder=True)
    _same(spark.read.parquet(sink), sensor_tables.line_stream_landing(spark, sf_small))


def test_previous_row_keeps_nullable_integers(spark, sf_small, tmp_path):
    """Previous values of a nullable integer column survive the state store."""
    from tidewater.streaming.processors import previous_row
    landing = str(tmp_path / "landing")
    _land_in_pieces(spark, sf_small, "sensor_readings", "seq", landing, 3)
    stream = previous_row(_stream(spark, landing, SENSOR_READINGS).select("seq", "id", "vc"), ["id"], ["seq"], ["vc"])
    run_available(stream, str(tmp_path / "out"), str(tmp_path / "ck"))
    from pyspark.sql import Window
    want = read_table(spark, sf_small, "sensor_readings").select(
        "seq", "id", "vc", F.lag("vc").over(Window.partitionBy("id").orderBy("seq")).alias("prev_vc"))
    _same(spark.read.parquet(str(tmp_path / "out")).select("seq", "id", "vc", "prev_vc"), want)


def test_text_folder_stream_reads_new_files(spark, tmp_path):
    from tidewater.sources.files import read_text_folder
    folder = tmp_path / "words"
    folder.mkdir()
    # Made-up word files for the test.
    (folder / "a.txt").write_text("hello world\nhello\n")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run_available(read_text_folder(spark, str(folder), streaming=True), out, ck)
    (folder / "b.txt").write_text("again\n")
    run_available(read_text_folder(spark, str(folder), streaming=True), out, ck)
    got = spark.read.parquet(out)
    assert sorted(r["value"] for r in got.collect()) == ["again", "hello", "hello world"]
    assert got.where(F.col("path").endswith("b.txt")).count() == 1


@pytest.mark.parametrize("stream_fn,batch_fn", [(jobs.sensor_running_total_stream, sensors.sensor_running_total),
                                                (jobs.sensor_sum_changelog_stream, sensors.sensor_sum_changelog)],
                         ids=["running_total", "changelog"])
def test_stream_equals_batch_other_cuts(spark, sf_small, tmp_path, stream_fn, batch_fn):
    """Five pieces, a restart after three: results do not depend on the cuts."""
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    _land_in_pieces(spark, sf_small, "sensor_readings", "seq", landing, 5, which=[0, 1, 2])
    run_available(stream_fn(_stream(spark, landing, SENSOR_READINGS, max_files=2)), out, ck)
    _land_in_pieces(spark, sf_small, "sensor_readings", "seq", landing, 5, which=[3, 4])
    run_available(stream_fn(_stream(spark, landing, SENSOR_READINGS, max_files=1)), out, ck)
    _same(spark.read.parquet(out), batch_fn(spark, sf_small))
