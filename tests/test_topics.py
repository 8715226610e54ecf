import json

import pytest

from tests.oracle import duck, rows_of
from tidewater.plans import topics as t

CASES = [
    (t.topic_json_sensors, t.TOPIC_JSON_SENSORS_SQL, []),
    (t.topic_csv_sensors, t.TOPIC_CSV_SENSORS_SQL, []),
    (t.topic_json_filter_sensor, t.TOPIC_JSON_FILTER_SENSOR_SQL, []),
    (t.topic_csv_to_json_topic, t.TOPIC_CSV_TO_JSON_TOPIC_SQL, ["out_value"]),
    (t.topic_sql_tumble_event, t.TOPIC_SQL_TUMBLE_EVENT_SQL, []),
    (t.topic_sql_tumble_clock, t.TOPIC_SQL_TUMBLE_CLOCK_SQL, []),
    (t.unified_sensor_readings, t.UNIFIED_SENSOR_READINGS_SQL, []),
    (t.sensor_upsert_latest, t.SENSOR_UPSERT_LATEST_SQL, ["key_json", "value_json"]),
    (t.sensor_kv_latest, t.SENSOR_KV_LATEST_SQL, ["store_value"]),
    (t.sensor_kv_hash, t.SENSOR_KV_HASH_SQL, ["field_value"]),
    (t.sensor_search_index, t.SENSOR_SEARCH_INDEX_SQL, ["body"]),
]


def _json_cols_parsed(pdf, cols):
    pdf = pdf.copy()
    for c in cols:
        pdf[c] = pdf[c].map(lambda v: None if v is None else json.dumps(json.loads(v), sort_keys=True))
    return pdf


def _check(spark, base, fn, sql, json_cols):
    got = _json_cols_parsed(fn(spark, base).toPandas(), json_cols)
    want = _json_cols_parsed(duck(base, sql), json_cols)
    assert list(got.columns) == list(want.columns)
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w)
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= 1e-6 * max(1.0, abs(y)), (a, b)
            else:
                assert x == y, (a, b)


@pytest.mark.parametrize("fn,sql,json_cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, fn, sql, json_cols):
    _check(spark, sf_mid, fn, sql, json_cols)


@pytest.mark.parametrize("fn,sql,json_cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql, json_cols):
    _check(spark, odd_dir, fn, sql, json_cols)


def test_json_validity_rules(spark):
    from pyspark.sql import functions as F
    from tidewater.sources.topics import parse_json_reading
    # Made-up message values covering each validity rule.
    values = ['{"id":"a","ts":1,"vc":2.5}', '{"vc":1,"ts":2,"id":"b","fw":"x"}', '{"id":"a","ts":1.5,"vc":1}',
              '{"id":5,"ts":1,"vc":1}', '{"id":"","ts":1,"vc":1}', '{"id":"a","ts":1', '{"id":"a","ts":1}',
              '{"id":"a","ts":1,"vc":"3"}', '[1]']
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [r["ok"] for r in df.select(parse_json_reading(F.col("value")).alias("r")).select("r.ok").collect()]
    assert got == [True, True, False, False, False, False, False, False, False]


def test_quarantine_stream_splits_every_message(spark, sf_small, tmp_path):
    from tidewater.schemas import TOPIC_MESSAGES
    from tidewater.sources.topics import json_readings, split_quarantine_stream
    stream = (spark.readStream.schema(TOPIC_MESSAGES).option("pathGlobFilter", "topic_messages.parquet")
              .parquet(sf_small))
    good, bad = str(tmp_path / "good"), str(tmp_path / "bad")
    split_quarantine_stream(json_readings(stream), good, bad, str(tmp_path / "ck"))
    batch = t.topic_json_sensors(spark, sf_small)
    assert spark.read.parquet(good).count() == batch.where("status = 'ok'").count()
    assert spark.read.parquet(bad).count() == batch.where("status = 'bad'").count()
