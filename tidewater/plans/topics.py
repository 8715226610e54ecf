"""Sensor readings from message topics: typed tables with quarantine,
continuous filters, SQL windows, unions and the latest-reading stores.

Topic ``sensor_json`` carries ``{"id", "ts" (epoch ms), "vc"}`` objects;
topic ``sensor_csv`` carries ``id,ts,vc`` text with ``ts`` in seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.combine import union_all
from tidewater.session import scratch_path
from tidewater.sinks.history import KeyHistory
from tidewater.sources import read_table, read_table_stream
from tidewater.sources.topics import DECIMAL_PATTERN, INTEGER_PATTERN, csv_readings, json_readings, quarantine, valid

__all__ = ["topic_key_history", "topic_json_sensors", "topic_csv_sensors", "topic_json_filter_sensor", "topic_csv_to_json_topic",
           "topic_sql_tumble_event", "topic_sql_tumble_clock", "unified_sensor_readings",
           "sensor_upsert_latest", "sensor_kv_latest", "sensor_kv_hash", "sensor_search_index"]

FILTER_SENSOR = "sensor_2"
CSV_EXPORT_FROM_ID = "1002"
HASH_NAME = "0213"
INDEX_NAME = "sensor"


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The message landing table."""
    return read_table(spark, base_dir, "topic_messages")


def topic_json_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    """JSON topic as typed readings with quarantine."""
    res = json_readings(messages(spark, base_dir))
    return res.select("partition", "offset", "id", "ts", "vc", "rt", "status")


def topic_csv_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    """CSV topic as typed readings with quarantine."""
    res = csv_readings(messages(spark, base_dir))
    return res.select("partition", "offset", "id", "ts", "vc", "rt", "status")


def filter_sensor(readings: DataFrame, sensor_id: str = FILTER_SENSOR) -> DataFrame:
    """Valid readings of one sensor; append-only, so it runs as a stream too."""
    return valid(readings).where(F.col("id") == F.lit(sensor_id)).select("partition", "offset", "id", "ts", "vc")


def topic_json_filter_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings of sensor_2 from the JSON topic."""
    return filter_sensor(json_readings(messages(spark, base_dir)))


def declare_csv_table(spark: SparkSession, msgs: DataFrame, name: str = "sensor_csv_source",
                      watermark: str | None = "5 seconds") -> str:
    """Declare the CSV topic as a named table: typed columns, computed event
    time ``rt`` and, on a stream, a watermark on it."""
    table = valid(csv_readings(msgs)).select("partition", "offset", "id", "ts", "vc", "rt",
                                             F.col("broker_ts").alias("pt"))
    if watermark and table.isStreaming:
        table = table.withWatermark("rt", watermark)
    table.createOrReplaceTempView(name)
    return name


def csv_to_json_messages(spark: SparkSession, msgs: DataFrame, from_id: str = CSV_EXPORT_FROM_ID) -> DataFrame:
    """SQL job: CSV topic rows with ``id >= from_id`` (text order) as JSON
    messages without key, ready for a topic sink."""
    src = declare_csv_table(spark, msgs, watermark=None)
    return spark.sql(f"""
        SELECT partition, offset, to_json(named_struct('id', id, 'ts', ts, 'vc', vc)) AS out_value
        FROM {src} WHERE id >= :from_id""", args={"from_id": from_id})


def topic_csv_to_json_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the SQL job from CSV topic to JSON messages over the topic as a stream, and read its output topic."""
    folder = scratch_path(spark, "json-topic")
    run_csv_to_json_job(spark, read_table_stream(spark, base_dir, "topic_messages"), f"{folder}/out", f"{folder}/bad", f"{folder}/progress")
    return (spark.read.schema("partition int, offset bigint, value string").parquet(f"{folder}/out")
            .select("partition", "offset", F.col("value").alias("out_value")))


def csv_to_json_statements(source_path: str, sink_path: str, sink: str = "json_output", from_id: str = CSV_EXPORT_FROM_ID) -> list[str]:
    """The CSV-to-JSON job as three SQL statements: declare the topic, declare the output as table ``sink``, insert."""
    return [f"""
        CREATE OR REPLACE TEMPORARY VIEW csv_topic USING parquet OPTIONS (path '{source_path}')""", f"""
        CREATE TABLE {sink} (value STRING) USING text LOCATION '{sink_path}'""", f"""
        INSERT INTO {sink}
        SELECT to_json(named_struct('id', part[0], 'ts', try_cast(part[1] AS BIGINT), 'vc', CAST(part[2] AS DOUBLE)))
        FROM (SELECT split(value, ',', -1) AS part FROM csv_topic WHERE topic = 'sensor_csv' AND value IS NOT NULL)
        WHERE size(part) = 3 AND part[0] >= '{from_id}' AND part[0] <> '' AND try_cast(part[1] AS BIGINT) IS NOT NULL
          AND part[1] RLIKE r'{INTEGER_PATTERN}' AND part[2] RLIKE r'{DECIMAL_PATTERN}'"""]


def tumble_sql(spark: SparkSession, msgs: DataFrame, time_col: str, delay: str = "5 seconds") -> DataFrame:
    """Level sum per id in 10 s windows of ``rt`` or ``pt``; on a stream, messages may come up to ``delay`` late."""
    src = declare_csv_table(spark, msgs, watermark=delay)
    return spark.sql(f"""
        SELECT id, sum(vc) AS vc_sum, window.start AS stt, window.end AS ent
        FROM {src} GROUP BY id, window({time_col}, '10 seconds')""")


def topic_sql_tumble_event(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level sum per id in 10 s windows of event time ``rt`` (watermark 5 s on streams)."""
    return tumble_sql(spark, messages(spark, base_dir), "rt")


def topic_sql_tumble_clock(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same on the processing clock, supplied as the broker time."""
    return tumble_sql(spark, messages(spark, base_dir), "pt")


def unified_readings(table: DataFrame, msgs: DataFrame) -> DataFrame:
    """Readings of the table and of both topics in one schema; duplicates stay."""
    from_table = table.select(F.lit("table").alias("source"), F.col("seq").alias("src_id"), "id", "ts",
                              F.col("vc").cast("double").alias("vc"))

    def from_topic(readings: DataFrame, name: str, ts: F.Column) -> DataFrame:
        return valid(readings).select(F.lit(name).alias("source"),
                                      (F.col("partition").cast("long") * F.lit(10 ** 12) + F.col("offset")).alias("src_id"),
                                      "id", ts.alias("ts"), "vc")

    return union_all(from_table,
                     from_topic(json_readings(msgs), "sensor_json", F.expr("(ts - pmod(ts, 1000)) div 1000")),
                     from_topic(csv_readings(msgs), "sensor_csv", F.col("ts")))


def unified_sensor_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Table and both topics in one reading schema."""
    return unified_readings(read_table(spark, base_dir, "sensor_readings"), messages(spark, base_dir))


def latest_json_readings(msgs: DataFrame) -> DataFrame:
    """Latest valid reading per id: latest broker time, then higher
    partition, then higher offset.  A grouped ``max_by`` combines partially
    in every task, so a hot sensor never gathers its messages in one place,
    and replaying a message changes nothing."""
    ok = valid(json_readings(msgs))
    order = F.struct("broker_ts", "partition", "offset")
    return ok.groupBy("id").agg(F.max_by(F.struct("ts", "vc"), order).alias("r")).select(
        "id", F.col("r.ts").alias("ts"), F.col("r.vc").alias("vc"))


def topic_key_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every value that a message key had, from when to when, from a stored table fed by a stream of the topics."""
    history = KeyHistory(scratch_path(spark, "key-history"))
    history.run(read_table_stream(spark, base_dir, "topic_messages"))
    history.compact(spark)
    return history.periods(spark)


def sensor_upsert_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compacted content of a keyed topic upserted with the latest readings."""
    latest = latest_json_readings(messages(spark, base_dir))
    return latest.select("id", F.to_json(F.struct("id")).alias("key_json"),
                         F.to_json(F.struct("id", "vc")).alias("value_json"), "vc")


def sensor_kv_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store content: one key per sensor holding its latest JSON record."""
    latest = latest_json_readings(messages(spark, base_dir))
    return latest.select(F.col("id").alias("store_key"), F.to_json(F.struct("id", "ts", "vc")).alias("store_value"))


def sensor_kv_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store content: the latest records as fields of one named hash."""
    latest = latest_json_readings(messages(spark, base_dir))
    return latest.select(F.lit(HASH_NAME).alias("hash_name"), F.col("id").alias("field"),
                         F.to_json(F.struct("id", "ts", "vc")).alias("field_value"))


def index_documents(readings: DataFrame, index: str = INDEX_NAME) -> DataFrame:
    """One document per valid message, keyed by topic/partition/offset so a
    replayed batch overwrites rather than duplicates."""
    return valid(readings).select(
        F.lit(index).alias("index"),
        F.concat_ws("/", "topic", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("doc_id"),
        F.to_json(F.struct("id", "ts", "vc")).alias("body"))


def sensor_search_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """One search document per valid JSON message."""
    return index_documents(json_readings(messages(spark, base_dir)))


_JSON_OK = """
  CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT'
    AND json_type(value, '$.id') = 'VARCHAR' AND json_extract_string(value, '$.id') <> ''
    AND json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT')
    AND json_type(value, '$.vc') IN ('BIGINT', 'UBIGINT', 'DOUBLE') ELSE false END
"""
_JSON = f"""
WITH m AS (SELECT topic, partition, "offset", ts AS broker_ts, value,
                  coalesce({_JSON_OK}, false) AS ok
           FROM topic_messages WHERE topic = 'sensor_json' AND value IS NOT NULL),
     j AS (SELECT topic, partition, "offset", broker_ts, ok,
                  CASE WHEN ok THEN json_extract_string(value, '$.id') END AS id,
                  CASE WHEN ok THEN CAST(json_extract(value, '$.ts') AS BIGINT) END AS ts,
                  CASE WHEN ok THEN CAST(json_extract(value, '$.vc') AS DOUBLE) END AS vc
           FROM m)
"""
_CSV = r"""
WITH m AS (SELECT partition, "offset", ts AS broker_ts, string_split(value, ',') AS p
           FROM topic_messages WHERE topic = 'sensor_csv' AND value IS NOT NULL),
     c AS (SELECT partition, "offset", broker_ts,
                  coalesce(len(p) = 3 AND p[1] <> '' AND regexp_full_match(p[2], '[+-]?[0-9]+')
                           AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
                           AND regexp_full_match(p[3], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'), false) AS ok, p
           FROM m),
     r AS (SELECT partition, "offset", broker_ts, ok,
                  CASE WHEN ok THEN p[1] END AS id, CASE WHEN ok THEN CAST(p[2] AS BIGINT) END AS ts,
                  CASE WHEN ok THEN CAST(p[3] AS DOUBLE) END AS vc FROM c)
"""
TOPIC_JSON_SENSORS_SQL = _JSON + """
SELECT partition, "offset", id, ts, vc, CASE WHEN ok THEN make_timestamp(ts * 1000) END AS rt,
       CASE WHEN ok THEN 'ok' ELSE 'bad' END AS status FROM j
"""
TOPIC_CSV_SENSORS_SQL = _CSV + """
SELECT partition, "offset", id, ts, vc, CASE WHEN ok THEN make_timestamp(ts * 1000000) END AS rt,
       CASE WHEN ok THEN 'ok' ELSE 'bad' END AS status FROM r
"""
TOPIC_JSON_FILTER_SENSOR_SQL = _JSON + """
SELECT partition, "offset", id, ts, vc FROM j WHERE ok AND id = 'sensor_2'
"""
TOPIC_CSV_TO_JSON_TOPIC_SQL = _CSV + """
SELECT partition, "offset", to_json(struct_pack(id := id, ts := ts, vc := vc)) AS out_value
FROM r WHERE ok AND id >= '1002'
"""
_TUMBLE = """
SELECT id, sum(vc) AS vc_sum, make_timestamp(({t} - {t} % 10000000)) AS stt,
       make_timestamp(({t} - {t} % 10000000) + 10000000) AS ent
FROM r WHERE ok GROUP BY id, stt, ent
"""
TOPIC_SQL_TUMBLE_EVENT_SQL = _CSV + _TUMBLE.format(t="(ts * 1000000)")
TOPIC_SQL_TUMBLE_CLOCK_SQL = _CSV + _TUMBLE.format(t="epoch_us(broker_ts)")
UNIFIED_SENSOR_READINGS_SQL = _JSON.replace("WITH m AS", "WITH jm AS").replace("FROM m)", "FROM jm)") + """,
""" + _CSV.replace("WITH m AS", "m AS") + """
SELECT 'table' AS source, seq AS src_id, id, ts, CAST(vc AS DOUBLE) AS vc FROM sensor_readings
UNION ALL SELECT 'sensor_json', partition * 1000000000000 + "offset", id, CAST(floor(ts / 1000) AS BIGINT), vc
          FROM j WHERE ok
UNION ALL SELECT 'sensor_csv', partition * 1000000000000 + "offset", id, ts, vc FROM r WHERE ok
"""
_LATEST = _JSON + """
, latest AS (SELECT id, arg_max(struct_pack(ts := ts, vc := vc), struct_pack(b := broker_ts, p := partition, o := "offset")) AS r
             FROM j WHERE ok GROUP BY id)
"""
SENSOR_UPSERT_LATEST_SQL = _LATEST + """
SELECT id, to_json(struct_pack(id := id)) AS key_json, to_json(struct_pack(id := id, vc := r.vc)) AS value_json,
       r.vc AS vc FROM latest
"""
SENSOR_KV_LATEST_SQL = _LATEST + """
SELECT id AS store_key, to_json(struct_pack(id := id, ts := r.ts, vc := r.vc)) AS store_value FROM latest
"""
SENSOR_KV_HASH_SQL = _LATEST + """
SELECT '0213' AS hash_name, id AS field, to_json(struct_pack(id := id, ts := r.ts, vc := r.vc)) AS field_value
FROM latest
"""
SENSOR_SEARCH_INDEX_SQL = _JSON + """
SELECT 'sensor' AS index, topic || '/' || partition || '/' || "offset" AS doc_id,
       to_json(struct_pack(id := id, ts := ts, vc := vc)) AS body FROM j WHERE ok
"""


def run_csv_to_json_job(spark: SparkSession, messages_stream: DataFrame, out_dir: str, bad_dir: str, checkpoint: str) -> None:
    """Continuous SQL insert job: CSV topic in, JSON messages out.

    ``out_dir`` gets the messages with the column ``value`` that
    ``sinks.stores.write_topic`` sends and the place of their source, ``bad_dir`` the topic, partition and
    offset of those that do not parse.  Each micro-batch is written under its
    number, so a restart neither loses nor repeats a message.
    """
    from tidewater.streaming.runner import run_available_batches

    def handle(batch: DataFrame, number: int) -> None:
        batch = batch.persist()
        session = batch.sparkSession
        (csv_to_json_messages(session, batch).select("partition", "offset", F.col("out_value").alias("value"))
         .write.mode("overwrite").parquet(f"{out_dir}/batch={number}"))
        quarantine(csv_readings(batch)).write.mode("overwrite").parquet(f"{bad_dir}/batch={number}")
        batch.unpersist()

    run_available_batches(messages_stream, handle, checkpoint)


def upsert_latest_stream(messages_stream: DataFrame, factory, checkpoint: str):
    """Keep a compacted keyed target up to date from the JSON topic stream.

    The latest reading per id is a grouped ``max_by`` kept in the state
    store; update mode emits the ids changed by each micro-batch, and every
    micro-batch is sent as keyed messages, so a replay rewrites the same
    keys.  Returns the started query.
    """
    from tidewater.sinks.stores import stream_into, write_keyed_messages
    latest = latest_json_readings(messages_stream)
    payload = latest.select(F.to_json(F.struct("id")).alias("key_json"),
                            F.to_json(F.struct("id", "vc")).alias("value_json"))
    return stream_into(payload, lambda batch: write_keyed_messages(batch, "key_json", "value_json", factory),
                       checkpoint, output_mode="update").trigger(availableNow=True).start()
TOPIC_KEY_HISTORY_SQL = """
WITH m AS (SELECT *, row_number() OVER w AS k, lag(value) OVER w AS old FROM topic_messages WHERE msg_key IS NOT NULL
           WINDOW w AS (PARTITION BY topic, msg_key ORDER BY ts, partition, "offset")),
     t AS (SELECT *, lead(ts) OVER (PARTITION BY topic, msg_key ORDER BY ts, partition, "offset") AS valid_to FROM m WHERE k = 1 OR value IS DISTINCT FROM old)
SELECT topic, partition, "offset", msg_key, value, ts AS valid_from, valid_to FROM t WHERE value IS NOT NULL
"""
