"""Sensor readings as tables: SQL and table queries, time attributes,
redistribution, user code per row, tagged carriers and sinks."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.time import local_time_text
from tidewater.operators.combine import connect_tagged
from tidewater.operators.partitioning import partition_by_key, rebalance, replicate_to_shards
from tidewater.operators.usercode import RowResource, map_with_resource
from tidewater.session import scratch_path
from tidewater.sinks.staged import ParquetStore, write_staged
from tidewater.sources import read_table
from tidewater.streaming.runner import run_available

__all__ = ["sensor_event_time_local", "sensor_table_filter_sum", "sensor_sql_group_aggregate",
           "sensor_sql_filter_view", "sensor_select_append", "sensor_partition_by_id", "sensor_rebalance",
           "sensor_replicate_shards", "sensor_map_with_setup", "connect_readings_logins",
           "sensor_custom_sink", "line_stream_landing"]

FILTER_ID = "sensor_1"
VIEW_NAME = "sensor_readings_view"
VIEW_FROM_ID = "sensor_2"
SHARDS = 4
LOCAL_OFFSET = "+08:00"


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sensor readings log."""
    return read_table(spark, base_dir, "sensor_readings")


def target_partitions(spark: SparkSession) -> int:
    """Partition count used by the redistribution jobs."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def sensor_event_time_local(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event time ``rt``, arrival time ``pt`` and ``rt`` as UTC+08:00 text."""
    r = readings(spark, base_dir)
    rt = F.timestamp_seconds("ts")
    return r.select("seq", "id", "vc", rt.alias("rt"), F.col("ingest_time").alias("pt"),
                    local_time_text(rt, LOCAL_OFFSET).alias("rt_local"))


def table_filter_sum(r: DataFrame, sensor_id: str = FILTER_ID) -> DataFrame:
    """Table query: one id, grouped, level summed as ``vc_count``."""
    return (r.where(F.col("id") == F.lit(sensor_id)).groupBy("id")
            .agg(F.sum(F.col("vc").cast("long")).alias("vc_count")))


def sensor_table_filter_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """One sensor's level sum as a table query."""
    return table_filter_sum(readings(spark, base_dir))


def sensor_sql_group_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """SQL over an unregistered frame, passed to the statement as a parameter."""
    return spark.sql("""
        SELECT id, count(*) AS n_rows, CAST(sum(vc) AS BIGINT) AS vc_sum
        FROM {r} GROUP BY id""", r=readings(spark, base_dir))


def sensor_sql_filter_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the readings as a view and filter it in SQL (text order)."""
    readings(spark, base_dir).createOrReplaceTempView(VIEW_NAME)
    return spark.sql(f"SELECT * FROM {VIEW_NAME} WHERE id >= :low", args={"low": VIEW_FROM_ID})


def select_append(r: DataFrame, sensor_id: str = FILTER_ID) -> DataFrame:
    """Filtered projection; append-only on a stream (no row is ever updated)."""
    return r.where(F.col("id") == F.lit(sensor_id)).select("seq", "id", "vc")


def sensor_select_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append-only (seq, id, vc) of sensor_1."""
    return select_append(readings(spark, base_dir))


def sensor_partition_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings co-located by sensor id."""
    return partition_by_key(readings(spark, base_dir), target_partitions(spark), "id")


def sensor_rebalance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings spread evenly over partitions."""
    return rebalance(readings(spark, base_dir), target_partitions(spark))


def sensor_replicate_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading copied to 4 shards."""
    r = readings(spark, base_dir).select("seq", "id", "ts", "vc")
    return replicate_to_shards(r, SHARDS).select("shard", "seq", "id", "ts", "vc")


class LabelResource(RowResource):
    """Appends ``label`` = id + '_' + vc (or 'null').  The formatter stands for
    a resource such as a connection: built once per partition in ``open``."""

    def open(self) -> None:
        self.separator = "_"

    def map_batch(self, batch: pd.DataFrame) -> pd.DataFrame:
        vc = batch["vc"].astype("Int32")
        label = batch["id"] + self.separator + vc.astype("string").fillna("null")
        return pd.DataFrame({"seq": batch["seq"], "id": batch["id"], "vc": vc, "label": label})

    def close(self) -> None:
        self.separator = None


LABEL_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
    T.StructField("vc", T.IntegerType()), T.StructField("label", T.StringType())])


def sensor_map_with_setup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-row label through a per-partition resource."""
    return map_with_resource(readings(spark, base_dir).select("seq", "id", "vc"), LabelResource, LABEL_SCHEMA)


def connect_readings_logins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings and logins in one tagged frame, without joining them."""
    r = readings(spark, base_dir)
    lg = read_table(spark, base_dir, "login_events")
    return connect_tagged(r, lg, "sensor", "login", ["id", "ts", "vc"], ["user_id", "ip", "event_type", "ts"],
                          shared=["seq"])


CUSTOM_SINK_SCHEMA = "seq bigint, id string, ts bigint, vc int"


def sensor_custom_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every reading to a user-written store, then read back what it shows.

    The target folder lies under the session's checkpoint folder, which
    every executor can reach.
    """
    folder = scratch_path(spark, "custom-sink")
    write_staged(readings(spark, base_dir).select("seq", "id", "ts", "vc"), ParquetStore(folder))
    return spark.read.schema(CUSTOM_SINK_SCHEMA).parquet(folder)


def land_lines(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
               landing_folder: bool = False, max_files_per_trigger: int = 1000) -> None:
    """Stream the lines table from ``source_dir`` into ``sink_dir``.

    ``source_dir`` holds ``file_lines.parquet``, or with ``landing_folder``
    it is a folder where files of the table keep landing.  Each micro-batch
    takes at most ``max_files_per_trigger`` files, so a large backlog is
    consumed in bounded steps, each committed to the checkpoint.
    """
    from tidewater.sources import read_landing_stream, read_table_stream
    stream = (read_landing_stream(spark, source_dir, "file_lines", max_files_per_trigger) if landing_folder
              else read_table_stream(spark, source_dir, "file_lines", max_files_per_trigger))
    run_available(stream.select("line_id", "path", "line_no", "value"), sink_dir, checkpoint)


def line_stream_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines read as a stream of landing files, written once each to a sink."""
    root = scratch_path(spark, "line-landing")
    land_lines(spark, base_dir, f"{root}/sink", f"{root}/checkpoint")
    return spark.read.schema("line_id bigint, path string, line_no int, value string").parquet(f"{root}/sink")


SENSOR_EVENT_TIME_LOCAL_SQL = """
SELECT seq, id, vc, make_timestamp(ts * 1000000) AS rt, make_timestamp(epoch_us(ingest_time)) AS pt,
       strftime(make_timestamp(ts * 1000000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS rt_local
FROM sensor_readings
"""
SENSOR_TABLE_FILTER_SUM_SQL = """
SELECT id, CAST(sum(vc) AS BIGINT) AS vc_count FROM sensor_readings WHERE id = 'sensor_1' GROUP BY id
"""
SENSOR_SQL_GROUP_AGGREGATE_SQL = """
SELECT id, count(*) AS n_rows, CAST(sum(vc) AS BIGINT) AS vc_sum FROM sensor_readings GROUP BY id
"""
SENSOR_SQL_FILTER_VIEW_SQL = """
SELECT seq, id, ts, vc, make_timestamp(epoch_us(ingest_time)) AS ingest_time
FROM sensor_readings WHERE id >= 'sensor_2'
"""
SENSOR_SELECT_APPEND_SQL = "SELECT seq, id, vc FROM sensor_readings WHERE id = 'sensor_1'"
_ALL_ROWS = "SELECT seq, id, ts, vc, make_timestamp(epoch_us(ingest_time)) AS ingest_time FROM sensor_readings"
SENSOR_PARTITION_BY_ID_SQL = _ALL_ROWS
SENSOR_REBALANCE_SQL = _ALL_ROWS
SENSOR_REPLICATE_SHARDS_SQL = """
SELECT CAST(s.shard AS INTEGER) AS shard, seq, id, ts, vc FROM sensor_readings, range(4) AS s(shard)
"""
SENSOR_MAP_WITH_SETUP_SQL = """
SELECT seq, id, vc, id || '_' || coalesce(CAST(vc AS VARCHAR), 'null') AS label FROM sensor_readings
"""
CONNECT_READINGS_LOGINS_SQL = """
SELECT 'sensor' AS side, seq, struct_pack(id := id, ts := ts, vc := vc) AS sensor,
       CAST(NULL AS STRUCT(user_id BIGINT, ip VARCHAR, event_type VARCHAR, ts BIGINT)) AS login
FROM sensor_readings
UNION ALL
SELECT 'login', seq, CAST(NULL AS STRUCT(id VARCHAR, ts BIGINT, vc INTEGER)),
       struct_pack(user_id := user_id, ip := ip, event_type := event_type, ts := ts)
FROM login_events
"""
SENSOR_CUSTOM_SINK_SQL = "SELECT seq, id, ts, vc FROM sensor_readings"
LINE_STREAM_LANDING_SQL = "SELECT line_id, path, line_no, value FROM file_lines"
