"""Sensor readings carried as messages on a topic (JSON or CSV values).

The landing table has one row per message: ``topic, partition, offset,
msg_key, value, ts`` (broker append time).  These readers turn one topic into
typed readings and quarantine what does not parse: every message with a
non-null value gives one row, with ``status`` ``ok`` or ``bad``.  Null values
are tombstones and are skipped.  Both parsers are JVM-side expressions, so a
topic of any size is parsed in parallel inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Instants are 64-bit counts of microseconds.
MAX_MICROS = 2 ** 63 - 1

INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Integer and decimal number patterns for delimited text fields.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def parse_json_reading(value: Column) -> Column:
    """Struct ``(id, ts, vc, ok)`` from a JSON object text.

    Valid: an object with a non-empty string ``id``, an integer ``ts`` and a
    numeric ``vc``; other fields are ignored and field order does not
    matter.  Invalid text (truncated, duplicate keys, wrong types) gives
    ``ok = false`` and null fields.
    """
    pair = parse_alone(value)
    return _checked(_is_alone(pair), *(F.try_variant_get(pair, f"$[0].{name}", "variant") for name in ("id", "ts", "vc")))


def parse_alone(value: Column) -> Column:
    """The text as the first item of a two-item variant array, with 0 as the second.

    The parser ignores what follows a complete value, so the 0 is only found
    if nothing else follows the message's own value.
    """
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(",0]")))


def _is_alone(pair: Column) -> Column:
    return (F.try_variant_get(pair, "$[1]", "string") == "0") & F.try_variant_get(pair, "$[2]", "variant").isNull()


def _checked(alone: Column, sensor: Column, ts: Column, vc: Column) -> Column:
    """The reading of three variants, which are null where the message's value has no such field or is no object."""
    vc_kind = F.schema_of_variant(vc)
    ok = F.coalesce(alone & (F.schema_of_variant(sensor) == "STRING") & (sensor.cast("string") != "") & F.schema_of_variant(ts).isin(*INT_TYPES)
                    & (vc_kind.isin(*INT_TYPES, "DOUBLE", "FLOAT") | vc_kind.startswith("DECIMAL")), F.lit(False))
    return F.struct(F.when(ok, sensor.cast("string")).alias("id"), F.when(ok, F.try_variant_get(ts, "$", "bigint")).alias("ts"),
                    F.when(ok, F.try_variant_get(vc, "$", "double")).alias("vc"), ok.alias("ok"))


def parse_csv_reading(value: Column, sep: str = ",") -> Column:
    """Struct ``(id, ts, vc, ok)`` from ``id,ts,vc`` text.

    Valid: exactly three fields, a non-empty id, an integer ts and a decimal
    vc, none empty.  Any other separator leaves one field and is invalid.
    """
    parts = F.split(value, sep, -1)
    ts_txt, vc_txt = F.try_element_at(parts, F.lit(2)), F.try_element_at(parts, F.lit(3))
    ok = F.coalesce(
        (F.size(parts) == 3) & (F.try_element_at(parts, F.lit(1)) != "")
        & ts_txt.rlike(INTEGER_PATTERN) & ts_txt.try_cast("bigint").isNotNull()
        & vc_txt.rlike(DECIMAL_PATTERN), F.lit(False))
    return F.struct(
        F.when(ok, F.try_element_at(parts, F.lit(1))).alias("id"),
        F.when(ok, ts_txt.try_cast("bigint")).alias("ts"),
        F.when(ok, vc_txt.try_cast("double")).alias("vc"),
        ok.alias("ok"))


def _values(messages: DataFrame, topic: str) -> DataFrame:
    rows = messages.where((F.col("topic") == topic) & F.col("value").isNotNull())
    return rows.select("topic", "partition", "offset", F.col("ts").alias("broker_ts"), "value")


def _readings(rows: DataFrame, reading: Column, ts_to_instant, most: int) -> DataFrame:
    """Typed readings; a valid ``ts`` beyond ``most`` has no instant, and its ``rt`` is null."""
    # The checks come out of a one-element generator, so later filters on
    # the fields stay above it: each message is parsed and checked once,
    # instead of once per predicate pushed down into the scan.
    out = rows.select("topic", "partition", "offset", "broker_ts",
                      F.inline(F.array(reading)))
    return out.select(
        "topic", "partition", "offset", "broker_ts", "id", "ts", "vc",
        F.when(F.col("ok") & (F.abs(F.col("ts")) <= most), ts_to_instant(F.col("ts"))).alias("rt"),
        F.when(F.col("ok"), F.lit("ok")).otherwise(F.lit("bad")).alias("status"))


def json_readings(messages: DataFrame, topic: str = "sensor_json") -> DataFrame:
    """Typed readings of a JSON topic; ``ts`` in epoch ms, ``rt`` its instant."""
    # One step each, so that a message is parsed once and each field taken out of it once.
    place = ["topic", "partition", "offset", "broker_ts"]
    pairs = _values(messages, topic).select(*place, parse_alone(F.col("value")).alias("pair"))
    fields = pairs.select(*place, _is_alone(F.col("pair")).alias("alone"), *(F.try_variant_get("pair", f"$[0].{name}", "variant").alias(f"{name}_field") for name in ("id", "ts", "vc")))
    return _readings(fields, _checked(*(F.col(name) for name in ("alone", "id_field", "ts_field", "vc_field"))), F.timestamp_millis, MAX_MICROS // 10 ** 3)


def csv_readings(messages: DataFrame, topic: str = "sensor_csv") -> DataFrame:
    """Typed readings of a CSV topic; ``ts`` in epoch seconds, ``rt`` its instant."""
    return _readings(_values(messages, topic), parse_csv_reading(F.col("value")), F.timestamp_seconds, MAX_MICROS // 10 ** 6)


def valid(readings: DataFrame) -> DataFrame:
    """The readings that parsed."""
    return readings.where(F.col("status") == "ok")


def quarantine(readings: DataFrame) -> DataFrame:
    """The bad messages with their topic, partition and offset."""
    return readings.where(F.col("status") == "bad").select("topic", "partition", "offset", "broker_ts")


def split_quarantine_stream(readings_stream: DataFrame, good_dir: str, bad_dir: str, checkpoint: str) -> None:
    """Run a topic reader as a stream: valid readings to ``good_dir``, bad
    messages (topic, partition, offset, broker time) to ``bad_dir``.  Each
    micro-batch is written under its batch id, so a replay overwrites it."""
    from tidewater.streaming.runner import run_available_batches

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        valid(batch).write.mode("overwrite").parquet(f"{good_dir}/batch={epoch_id}")
        quarantine(batch).write.mode("overwrite").parquet(f"{bad_dir}/batch={epoch_id}")
        batch.unpersist()

    run_available_batches(readings_stream, handle, checkpoint)
