import os
import uuid

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidewater.plans import sensor_tables as st

CASES = [
    (st.sensor_event_time_local, st.SENSOR_EVENT_TIME_LOCAL_SQL),
    (st.sensor_table_filter_sum, st.SENSOR_TABLE_FILTER_SUM_SQL),
    (st.sensor_sql_group_aggregate, st.SENSOR_SQL_GROUP_AGGREGATE_SQL),
    (st.sensor_sql_filter_view, st.SENSOR_SQL_FILTER_VIEW_SQL),
    (st.sensor_select_append, st.SENSOR_SELECT_APPEND_SQL),
    (st.sensor_partition_by_id, st.SENSOR_PARTITION_BY_ID_SQL),
    (st.sensor_rebalance, st.SENSOR_REBALANCE_SQL),
    (st.sensor_replicate_shards, st.SENSOR_REPLICATE_SHARDS_SQL),
    (st.sensor_map_with_setup, st.SENSOR_MAP_WITH_SETUP_SQL),
    (st.connect_readings_logins, st.CONNECT_READINGS_LOGINS_SQL),
    (st.sensor_custom_sink, st.SENSOR_CUSTOM_SINK_SQL),
    (st.line_stream_landing, st.LINE_STREAM_LANDING_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, fn, sql):
    assert_same(fn(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


def test_partition_by_id_colocates(spark, sf_mid):
    df = st.sensor_partition_by_id(spark, sf_mid)
    tagged = df.withColumn("pid", F.spark_partition_id()).select("id", "pid").distinct()
    spread = tagged.groupBy("id").agg(F.count("pid").alias("p"))
    assert spread.where("p <> 1").count() == 0


def test_rebalance_is_even(spark, sf_mid):
    tagged = st.sensor_rebalance(spark, sf_mid).withColumn("pid", F.spark_partition_id())
    sizes = [r["count"] for r in tagged.groupBy("pid").count().collect()]
    assert max(sizes) - min(sizes) <= 0.05 * (sum(sizes) / len(sizes)) + 1


def test_connect_recovers_each_side(spark, sf_mid):
    from tidewater.operators.combine import recover
    both = st.connect_readings_logins(spark, sf_mid)
    sensors = recover(both, "sensor", "sensor", ["seq"])
    readings = st.readings(spark, sf_mid).select("seq", "id", "ts", "vc")
    assert sensors.exceptAll(readings).count() == 0 and readings.exceptAll(sensors).count() == 0


class _CountingResource(st.LabelResource):
    folder = None

    def open(self):
        super().open()
        with open(os.path.join(self.folder, f"open-{uuid.uuid4().hex}"), "w"):
            pass

    def close(self):
        super().close()
        with open(os.path.join(self.folder, f"close-{uuid.uuid4().hex}"), "w"):
            pass


def test_resource_opened_and_closed_once_per_partition(spark, sf_small, tmp_path):
    from tidewater.operators.usercode import map_with_resource
    folder = str(tmp_path)

    class Res(_CountingResource):
        pass
    Res.folder = folder
    df = st.readings(spark, sf_small).select("seq", "id", "vc").repartition(5)
    assert map_with_resource(df, Res, st.LABEL_SCHEMA).count() == df.count()
    names = os.listdir(folder)
    opens = [n for n in names if n.startswith("open")]
    closes = [n for n in names if n.startswith("close")]
    assert len(opens) == len(closes) == 5


def test_resource_closed_on_failure(spark, tmp_path):
    from tidewater.operators.usercode import map_with_resource
    folder = str(tmp_path)

    class Failing(_CountingResource):
        def map_batch(self, batch):
            raise RuntimeError("boom")
    Failing.folder = folder
    df = spark.createDataFrame([(1, "a", 1)], "seq long, id string, vc int").coalesce(1)
    with pytest.raises(Exception):
        map_with_resource(df, Failing, st.LABEL_SCHEMA).collect()
    assert any(n.startswith("close") for n in os.listdir(folder))


def test_landing_stream_restart_adds_nothing(spark, sf_small, tmp_path):
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    st.land_lines(spark, sf_small, sink, ckpt)
    first = spark.read.parquet(sink).count()
    st.land_lines(spark, sf_small, sink, ckpt)
    again = spark.read.parquet(sink)
    assert again.count() == first == again.select("line_id").distinct().count()


def test_select_append_stream_equals_batch(spark, sf_small, tmp_path):
    from tidewater.sources import read_table_stream
    from tidewater.streaming.runner import run_available
    stream = st.select_append(read_table_stream(spark, sf_small, "sensor_readings"))
    run_available(stream, str(tmp_path / "out"), str(tmp_path / "ck"))
    got = spark.read.parquet(str(tmp_path / "out"))
    want = st.sensor_select_append(spark, sf_small)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
