"""Readers, generators and sinks: round trips through files and fake clients."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tidewater.plans import topics
from tidewater.schemas import TOPIC_MESSAGES


def test_delimited_round_trip(spark, tmp_path):
    from tidewater.sinks.files import write_delimited
    from tidewater.sources.files import read_delimited
    # Made-up readings for the test.
    df = spark.createDataFrame([("sensor_1", 1000, 10), ("sensor_2", 2000, None)], "id string, ts long, vc int")
    write_delimited(df, str(tmp_path / "out"), sep="|")
    lines = sorted(r["value"] for r in spark.read.text(str(tmp_path / "out")).collect())
    assert lines == ["sensor_1|1000|10", "sensor_2|2000|"]
    back = read_delimited(spark, str(tmp_path / "out"), "id string, ts long, vc int", sep="|")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_synthetic_generator_is_repeatable(spark):
    from tidewater.sources.synthetic import marketing_events, sensor_readings
    a = sensor_readings(spark, 10_000, ids=50, hot_share=0.3)
    b = sensor_readings(spark, 10_000, ids=50, hot_share=0.3)
    assert a.exceptAll(b).count() == 0
    share = a.where("id = 'sensor_1'").count() / 10_000
    assert 0.28 < share < 0.34
    assert a.select("seq").distinct().count() == 10_000
    m = marketing_events(spark, 1000)
    assert m.where("behavior IS NULL OR channel IS NULL").count() == 0


class FakeStore:
    """A key-value client that records its calls in a folder (a test double)."""

    def __init__(self, folder):
        self.folder = folder

    def _append(self, record):
        with open(os.path.join(self.folder, f"{os.getpid()}.jsonl"), "a") as fh:
            fh.write(json.dumps(record) + "\n")

    def set_many(self, mapping):
        for k, v in mapping.items():
            self._append({"op": "set", "key": k, "value": v})

    def hset_many(self, name, fields):
        for k, v in fields.items():
            self._append({"op": "hset", "name": name, "key": k, "value": v})

    def bulk_index(self, docs):
        for index, doc_id, body in docs:
            self._append({"op": "index", "index": index, "key": doc_id, "value": body})


def _replay(folder):
    state = {}
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name)) as fh:
            for line in fh:
                r = json.loads(line)
                state[(r["op"], r.get("name") or r.get("index"), r["key"])] = r["value"]
    return state


def test_store_sinks_are_idempotent(spark, sf_small, tmp_path):
    from tidewater.sinks.stores import write_hash, write_index, write_kv
    folder = str(tmp_path)
    kv = topics.sensor_kv_latest(spark, sf_small)
    hashed = topics.sensor_kv_hash(spark, sf_small)
    docs = topics.sensor_search_index(spark, sf_small)
    for _ in range(2):  # a replayed batch must leave the same content
        write_kv(kv, "store_key", "store_value", lambda: FakeStore(folder))
        write_hash(hashed, "hash_name", "field", "field_value", lambda: FakeStore(folder))
        write_index(docs, lambda: FakeStore(folder))
    state = _replay(folder)
    assert {k[2]: v for k, v in state.items() if k[0] == "set"} == {r[0]: r[1] for r in kv.collect()}
    assert {k[2]: v for k, v in state.items() if k[0] == "hset"} == {r[1]: r[2] for r in hashed.collect()}
    assert {k[2]: v for k, v in state.items() if k[0] == "index"} == {r[1]: r[2] for r in docs.collect()}


def test_labeled_sink(spark, tmp_path):
    from tidewater.sinks.files import write_labeled
    df = spark.createDataFrame([(1,), (2,)], "x int")
    write_labeled(df, "main", str(tmp_path / "res"))
    write_labeled(df.limit(1), "late", str(tmp_path / "res"))
    got = spark.read.parquet(str(tmp_path / "res")).groupBy("label").count().collect()
    assert {r["label"]: r["count"] for r in got} == {"main": 2, "late": 1}


def test_csv_to_json_job_restart(spark, sf_small, tmp_path):
    src = os.path.join(sf_small, "topic_messages.parquet")
    stream = (spark.readStream.schema(TOPIC_MESSAGES).option("pathGlobFilter", "topic_messages.parquet")
              .parquet(os.path.dirname(src)))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    bad = str(tmp_path / "bad")
    topics.run_csv_to_json_job(spark, stream, out, bad, ck)
    topics.run_csv_to_json_job(spark, stream, out, bad, ck)
    got = spark.read.parquet(out).select("value")
    want = topics.topic_csv_to_json_topic(spark, sf_small).select("out_value")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    rejected = topics.topic_csv_sensors(spark, sf_small).where("status = 'bad'").select("partition", "offset")
    held = spark.read.parquet(bad)
    assert held.count() == rejected.count() > 0 and held.select("partition", "offset").exceptAll(rejected).count() == 0


def test_broker_records_to_landing_shape(spark):
    from tidewater.sources.broker import as_messages
    raw = spark.createDataFrame([("t", 0, 5, b"k", b"1001,5,1.5", None)],
                                "topic string, partition int, offset long, key binary, value binary, timestamp timestamp")
    msg = as_messages(raw)
    assert msg.columns == ["topic", "partition", "offset", "msg_key", "value", "ts"]
    assert msg.first()["value"] == "1001,5,1.5"


def test_json_messages_omit_null_fields(spark):
    from tidewater.sinks.stores import to_json_messages
    df = spark.createDataFrame([("a", None)], "id string, vc double")
    assert to_json_messages(df).first()["value"] == '{"id":"a"}'


class FakeTopic:
    """A keyed-topic client appending messages to files (a test double)."""

    def __init__(self, folder):
        self.folder = folder

    def send_many(self, messages):
        with open(os.path.join(self.folder, f"{os.getpid()}-{id(self)}.jsonl"), "a") as fh:
            for key, value in messages:
                fh.write(json.dumps({"key": key, "value": value}) + "\n")


def test_upsert_stream_compacts_to_latest(spark, sf_small, tmp_path):
    folder = str(tmp_path / "topic")
    os.makedirs(folder)
    stream = (spark.readStream.schema(TOPIC_MESSAGES).option("pathGlobFilter", "topic_messages.parquet")
              .parquet(sf_small))
    q = topics.upsert_latest_stream(stream, lambda: FakeTopic(folder), str(tmp_path / "ck"))
    q.awaitTermination()
    compacted = {}
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name)) as fh:
            for line in fh:
                r = json.loads(line)
                compacted[r["key"]] = r["value"]
    want = {r["key_json"]: r["value_json"] for r in topics.sensor_upsert_latest(spark, sf_small).collect()}
    assert compacted == want


def test_topic_filter_stream_resumes(spark, sf_small, tmp_path):
    from tidewater.sources.topics import json_readings
    from tidewater.streaming.runner import run_available
    landing = str(tmp_path / "landing")
    msgs = spark.read.parquet(os.path.join(sf_small, "topic_messages.parquet"))
    # Land the messages in two pieces by broker time, earlier half first.
    middle = msgs.selectExpr("percentile_approx(unix_micros(ts), 0.5)").first()[0]
    first, second = msgs.where(F.unix_micros("ts") <= middle), msgs.where(F.unix_micros("ts") > middle)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for i, part in enumerate([first, second]):
        part.coalesce(1).write.parquet(os.path.join(landing, f"piece-{i}"))
        stream = (spark.readStream.schema(TOPIC_MESSAGES).option("recursiveFileLookup", "true")
                  .parquet(landing))
        run_available(topics.filter_sensor(json_readings(stream)), out, ck)
    got = spark.read.parquet(out)
    want = topics.topic_json_filter_sensor(spark, sf_small)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_read_text_folder_and_quarantine(spark, sf_small, tmp_path):
    from tidewater.sources.files import parse_sensor_lines, read_text_folder, write_quarantine
    folder = tmp_path / "landing"
    folder.mkdir()
    # Made-up sensor lines, some of them malformed on purpose.
    (folder / "a.csv").write_text("sensor_1,10,5\nsensor_2, 11,6\n\nsensor_3,12,n/a\n")
    (folder / "b.csv").write_text("sensor_1,13,7,extra\nsensor_4,14,8\n")
    lines = read_text_folder(spark, str(folder))
    assert lines.count() == 6
    numbered = lines.withColumn("line_id", F.monotonically_increasing_id()).withColumn("line_no", F.lit(0))
    parsed = parse_sensor_lines(numbered)
    assert sorted(r["id"] for r in parsed.where("status = 'ok'").collect()) == ["sensor_1", "sensor_4"]
    write_quarantine(parsed, str(tmp_path / "bad"))
    assert spark.read.parquet(str(tmp_path / "bad")).count() == 3


def test_command_line_catalog_and_run(spark, sf_small, tmp_path, capsys):
    from tidewater.__main__ import catalog, main
    names = catalog()
    assert "ad_clicks_by_province" in names and "keyed_user_function" in names
    assert main(["run", "ad_clicks_by_province", "--base-dir", sf_small, "--out", str(tmp_path / "res")]) == 0
    assert spark.read.parquet(str(tmp_path / "res")).count() > 0


def test_partition_sink_closes_on_failure(spark, tmp_path):
    from tidewater.sinks.custom import PartitionSink, write_with
    folder = str(tmp_path)

    class Failing(PartitionSink):
        def write(self, batch):
            raise RuntimeError("target refused the batch")

        def close(self, error):
            with open(os.path.join(folder, "closed"), "w") as fh:
                fh.write(type(error).__name__)

    df = spark.createDataFrame([(1,)], "x int").coalesce(1)
    with pytest.raises(Exception):
        write_with(df, Failing)
    assert open(os.path.join(folder, "closed")).read() == "RuntimeError"


def test_partition_sink_sees_every_row_once(spark, tmp_path):
    from tidewater.sinks.custom import PartitionSink, write_with
    folder = str(tmp_path)

    class Ids(PartitionSink):
        def open(self, partition_id):
            self.file = open(os.path.join(folder, str(partition_id)), "w")

        def write(self, batch):
            self.file.writelines(f"{value}\n" for value in batch.column("id").to_pylist())

        def close(self, error):
            self.file.close()

    assert write_with(spark.range(0, 10_000, 1, 7), Ids) == 10_000
    assert sorted(int(row.value) for row in spark.read.text(folder).collect()) == list(range(10_000))


def test_staged_store_shows_all_rows_or_none(spark, tmp_path):
    from tidewater.sinks.staged import ParquetStore, write_staged
    folder = str(tmp_path / "store")
    df = spark.range(0, 10_000, 1, 7).selectExpr("id", "cast(id % 13 as int) AS v")
    write_staged(df, ParquetStore(folder))

    class Refusing(ParquetStore):
        def stage(self, batches):
            name = super().stage(batches)
            if name and max(self.last(name)) == 9_999:
                raise RuntimeError("the store refused the last rows")
            return name

        def last(self, name):
            import pyarrow.parquet as pq
            system, path = self._open()
            return pq.read_table(f"{path}/_staged/{name}", filesystem=system).column("id").to_pylist()

    with pytest.raises(Exception):
        write_staged(df, Refusing(folder))
    back = spark.read.parquet(folder)
    assert back.count() == 10_000 and back.exceptAll(df).count() == 0


def test_queries_write_what_they_say(spark, sf_small, tmp_path):
    from tidewater.plans import files, shop_log
    parsed = files.water_lines_parse(spark, sf_small, str(tmp_path / "bad"))
    assert sorted(row.line_id for row in spark.read.parquet(str(tmp_path / "bad")).collect()) == sorted(
        row.line_id for row in parsed.where("status = 'bad'").collect())
    exported = files.water_csv_range_export(spark, sf_small, str(tmp_path / "export"))
    assert sorted(row.value for row in spark.read.text(str(tmp_path / "export")).collect()) == sorted(row.out_line for row in exported.collect())
    counts = shop_log.ad_click_blacklist(spark, sf_small, str(tmp_path / "blacklist"))
    blocked = spark.read.parquet(str(tmp_path / "blacklist"))
    assert blocked.count() == blocked.select("user_id", "ad_id", "day").distinct().count()
    assert (blocked.count() > 0) == (counts.where("blocked > 0").count() > 0)


def test_sql_text_alone_runs_the_csv_to_json_job(spark, sf_small, tmp_path):
    from tidewater.plans import topics
    for statement in topics.csv_to_json_statements(f"{sf_small}/topic_messages.parquet", str(tmp_path / "out")):
        spark.sql(statement)
    got = sorted(row.value for row in spark.read.text(str(tmp_path / "out")).collect())
    assert got == sorted(row.out_value for row in topics.topic_csv_to_json_topic(spark, sf_small).collect())
