"""Messages, keys and tables that once slipped through; all rows here are made up."""

import pytest

from tidewater.operators.usercode import KeyedFunction, MergeableAccumulator, aggregate_with, keyed_process
from tidewater.plans.sensor_tables import line_stream_landing
from tidewater.schemas import TOPIC_MESSAGES
from tidewater.sources.files import parse_sensor_lines
from tidewater.sources.topics import csv_readings, json_readings


def messages(spark, topic, values):
    return spark.createDataFrame([(topic, 0, i, None, value, None) for i, value in enumerate(values)], TOPIC_MESSAGES)


def test_json_with_anything_after_the_object_is_bad(spark):
    good = '{"id":"a","ts":5,"vc":1.5}'
    values = [good, f" {good} ", f"{good} junk", good + good, f"{good},1", f"{good}]", "[" + good + "]", "", "5"]
    assert [row.status for row in json_readings(messages(spark, "sensor_json", values)).orderBy("offset").collect()] == ["ok"] * 2 + ["bad"] * 7


def test_csv_with_line_breaks_is_bad_and_far_times_have_no_instant(spark):
    rows = csv_readings(messages(spark, "sensor_csv", ["a,5,1.5", "a,5,1.5\r", "a,5\n,1.5", "a,99999999999999999,1"])).orderBy("offset").collect()
    assert [row.status for row in rows] == ["ok", "bad", "bad", "ok"]
    assert rows[0].rt is not None and rows[3].rt is None


def test_sensor_lines_with_line_breaks_are_bad(spark):
    lines = spark.createDataFrame([(0, "p", 1, "s,5,7"), (1, "p", 2, "s,5,7\r")], "line_id long, path string, line_no int, value string")
    assert [row.status for row in parse_sensor_lines(lines).orderBy("line_id").collect()] == ["ok", "bad"]


@pytest.mark.parametrize("kind", ["long", "string"])
def test_null_is_one_key_for_user_code(spark, kind):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        frame = spark.createDataFrame([(None if i % 2 else 7, i, float(i)) for i in range(10)], "k long, seq long, v double").selectExpr(f"cast(k as {kind}) k", "seq", "v").coalesce(1)

        class Count(KeyedFunction):
            def on_row(self, key, row, state, timers):
                state["n"] = state.get("n", 0) + 1
                return [{"n": state["n"]}]

        assert sorted(row.n for row in keyed_process(frame, ["k"], ["seq"], Count(), "n long", "seq").collect()) == sorted([1, 2, 3, 4, 5] * 2)
        mean = MergeableAccumulator(lambda g: g.agg(["sum", "count"]), lambda g: g.sum(), lambda a: a["sum"] / a["count"], ["sum", "count"])
        from pyspark.sql.types import DoubleType
        assert {str(row.k): row.result for row in aggregate_with(frame, ["k"], "v", mean, DoubleType()).collect()} == {"None": 5.0, "7": 4.0}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_landing_lines_from_part_files(spark, sf_small, tmp_path):
    lines = spark.read.parquet(f"{sf_small}/file_lines.parquet")
    lines.repartition(5).write.parquet(str(tmp_path / "file_lines.parquet"))
    assert line_stream_landing(spark, str(tmp_path)).count() == lines.count()
