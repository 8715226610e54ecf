"""User functions over windows and ordered rows, changelogs, and the strict pattern job."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tests.test_streaming import _land_in_pieces, _same, _stream
from tidewater.operators.changelog import grouped_changes, replayed
from tidewater.operators.folds import OrderedFold, group_fold, running_fold
from tidewater.operators.sequence import SplitOptions
from tidewater.operators.windowed import process_windows
from tidewater.plans import sensor_levels as levels
from tidewater.plans.sensor_tables import sensor_sql_group_aggregate
from tidewater.schemas import SENSOR_READINGS
from tidewater.sources import read_table
from tidewater.streaming.runner import run_available

CASES = [
    (levels.sensor_window_outliers, levels.SENSOR_WINDOW_OUTLIERS_SQL),
    (levels.sensor_pattern_strict_stream, levels.SENSOR_PATTERN_STRICT_STREAM_SQL),
    (levels.sensor_daily_rise, levels.SENSOR_DAILY_RISE_SQL),
    (levels.sensor_band_changelog, levels.SENSOR_BAND_CHANGELOG_SQL),
    (levels.sensor_hourly_report, levels.SENSOR_HOURLY_REPORT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_sql(request, spark, fn, sql, folder):
    base = request.getfixturevalue(folder)
    assert_same(fn(spark, base), base, sql)


def test_a_window_of_many_batches(spark):
    """A function sees all rows of a window in order, however many batches they fill, and may stop early."""
    def first_and_count(window, rows):
        if window.key == ("skipped",):
            return
        values = [value for batch in rows for value in batch.column("value").to_pylist()]
        assert values == sorted(values)
        yield pa.RecordBatch.from_pydict({"key": [window.key[0]], "first": [values[0]], "n": [len(values)], "seconds": [int((window.end - window.start).total_seconds())]})

    rows = spark.range(50_000).select(F.when(F.col("id") % 5 == 0, "skipped").when(F.col("id") % 5 == 1, None).otherwise("big").alias("key"),
                                      (-F.col("id")).alias("value"), F.timestamp_seconds(F.col("id") % 100).alias("at"))
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        got = process_windows(rows, ["key"], F.col("at"), "1 minute", ["value"], first_and_count, "key string, first bigint, n bigint, seconds bigint").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(map(str, map(tuple, got))) == ["('big', -49959, 18000, 60)", "('big', -49999, 12000, 60)", "(None, -49956, 6000, 60)", "(None, -49996, 4000, 60)"]


# A fold whose order matters: x -> a * x + b, one step after the other, modulo a prime.
PRIME = 1_000_003
STEPS = OrderedFold(["a", "b"], {"by": "bigint", "plus": "bigint"}, lambda rows: {"by": rows["a"], "plus": rows["b"]},
                    lambda left, right: {"by": left["by"] * right["by"] % PRIME, "plus": (left["plus"] * right["by"] + right["plus"]) % PRIME})


def test_fold_in_order_equals_a_plain_loop(spark):
    rng = random.Random(4)
    rows = [(i, "hot" if rng.random() < 0.5 else rng.choice(["a", "b", "c", None]), rng.randrange(1, 999), rng.randrange(999)) for i in range(6000)]
    want, state = {}, {}
    for at, key, a, b in rows:
        by, plus = state.get(key, (1, 0))
        want[at] = state[key] = (by * a % PRIME, (plus * a + b) % PRIME)
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "at long, key string, a long, b long")
    for opts in (None, SplitOptions(hot_keys=[("hot",), ("a",)], sample_fraction=1.0)):
        assert {row.at: (row.by, row.plus) for row in running_fold(frame, ["key"], ["at"], STEPS, opts).collect()} == want
        assert {row.key: (row.by, row.plus) for row in group_fold(frame, ["key"], ["at"], STEPS, opts).collect()} == state


def test_daily_rise_by_hand(spark):
    # Readings made up for the test: the order of levels decides, null levels count for nothing, and a day ends the search.
    rows = [(1, "a", 0, None), (2, "a", 5, 10), (3, "a", 1, 50), (4, "a", 9, None), (5, "a", 9, 20), (6, "b", 0, 50), (7, "b", 0, 20), (8, "b", 0, 10), (9, "a", 86400, 99)]
    frame = spark.createDataFrame([(*row, None) for row in rows], SENSOR_READINGS)
    folded = running_fold(levels._with_day(frame), ["id", "day"], ["seq"], levels.LARGEST_RISE)
    assert {row.seq: row.rise for row in levels._rises(folded).collect()} == {1: None, 2: 0, 3: 40, 4: 40, 5: 40, 6: 0, 7: 0, 8: 0, 9: 0}


def test_streams_equal_batches_across_a_restart(spark, sf_small, tmp_path):
    landing = str(tmp_path / "landing")
    for which in ([0, 1], [2]):
        _land_in_pieces(spark, sf_small, "sensor_readings", "seq", landing, 3, which=which)
        run_available(levels.sensor_daily_rise_stream(_stream(spark, landing, SENSOR_READINGS)), str(tmp_path / "rise"), str(tmp_path / "ck-rise"))
        levels.run_band_changelog_stream(_stream(spark, landing, SENSOR_READINGS), str(tmp_path / "bands"), str(tmp_path / "ck-bands"))
    _same(spark.read.parquet(str(tmp_path / "rise")), levels.sensor_daily_rise(spark, sf_small))
    _same(spark.read.parquet(str(tmp_path / "bands")).drop("epoch"), levels.sensor_band_changelog(spark, sf_small))


def test_strict_pattern_job_across_restarts(spark, sf_small, tmp_path):
    """Late readings are put aside and do not stand between others; the end marker brings out the last matches."""
    landing, folder = str(tmp_path / "landing"), str(tmp_path / "job")
    last = read_table(spark, sf_small, "sensor_readings").agg(F.max("seq"), F.max("ts")).first()
    # Made up for the test: a late reading between two of three high ones.
    extra = [(last[0] + 1, "new", last[1] + 1, 31), (last[0] + 2, "new", last[1] - 7200, 99), (last[0] + 3, "new", last[1] + 2, 32), (last[0] + 4, "new", last[1] + 3, 33)]
    for which in ([0, 1], [2]):
        _land_in_pieces(spark, sf_small, "sensor_readings", "seq", landing, 3, which=which)
        levels.strict_pattern_job(folder).run(_stream(spark, landing, SENSOR_READINGS))
    spark.createDataFrame([(*row, None) for row in extra], SENSOR_READINGS).coalesce(1).write.parquet(f"{landing}/piece-999")
    job = levels.strict_pattern_job(folder)
    job.run(_stream(spark, landing, SENSOR_READINGS))
    assert job.matches(spark).where("id = 'new'").count() == 0
    job.close(spark)
    got = job.matches(spark)
    assert got.where("id = 'new'").select("seq1", "seq2", "seq3").first() == (last[0] + 1, last[0] + 3, last[0] + 4)
    assert [row.seq for row in job.late_rows(spark).collect()] == [last[0] + 2]
    _same(got.where("id <> 'new'").select("id", "seq1", "seq2", "seq3", "ts1", "ts3"), levels.sensor_pattern_strict_stream(spark, sf_small))


def test_strict_pattern_on_a_session_with_default_settings(spark, tmp_path):
    """Spark's default state store can't hold the job's state, so the library picks one that can."""
    plain = spark.newSession()
    plain.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    # Readings made up for the test.
    rows = [(1, "a", 10, 31), (2, "a", 12, 33), (3, "a", 11, 32), (4, "b", 11, 40), (5, "b", 12, None), (6, "a", 13, 30)]
    plain.createDataFrame([(*row, None) for row in rows], SENSOR_READINGS).write.parquet(f"{tmp_path}/sensor_readings.parquet")
    assert [tuple(row) for row in levels.sensor_pattern_strict_stream(plain, str(tmp_path)).collect()] == [("a", 1, 3, 2, 10, 12)]


def test_changelogs_replay_to_the_table(spark, sf_small):
    readings = read_table(spark, sf_small, "sensor_readings")
    counted = readings.select("seq", "id", F.lit(1).cast("long").alias("n"), F.coalesce(F.col("vc").cast("long"), F.lit(0)).alias("vc_sum"))
    log = grouped_changes(counted, ["id"], ["seq"], ["vc_sum"])
    table = sensor_sql_group_aggregate(spark, sf_small)
    _same(replayed(log, ["id"], ["seq", "part"], ["n", "vc_sum"]).toDF("id", "n", "vc_sum"), table.select("id", *table.columns[1:]).toDF("id", "n", "vc_sum"))


def test_a_band_comes_and_goes(spark):
    # Made up for the test: one sensor moves from band 1 to band 2 and back, and rests once.
    moves = spark.createDataFrame([(1, 2, 1, 1, 15), (2, 1, 1, -1, -15), (2, 2, 2, 1, 20), (3, 1, 2, 0, 0), (4, 1, 2, -1, -20), (4, 2, 1, 1, 11)],
                                  "seq long, move int, band int, n long, vc_sum long")
    got = levels._numbered(grouped_changes(moves, ["band"], ["seq", "move"], ["vc_sum"])).orderBy("seq", "ord").collect()
    assert [tuple(row) for row in got] == [(1, 1, "+I", 1, 1, 15), (2, 1, "-D", 1, 1, 15), (2, 2, "+I", 2, 1, 20), (4, 1, "-D", 2, 1, 20), (4, 2, "+I", 1, 1, 11)]
