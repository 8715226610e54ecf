"""Analyses of the text landing folder: word files and sensor CSV files.

Words: lines under ``landing/words/`` split on single spaces with empty
tokens dropped (see ``functions.text.split_words``); case-sensitive, no
normalisation.  Sensor lines: lines under ``landing/water/`` parsed by
``sources.files.parse_sensor_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import register_upper, words_of_lines
from tidewater.operators.sequence import running_aggregates
from tidewater.operators.windows import time_window_aggregate
from tidewater.session import scratch_path
from tidewater.sinks.files import write_lines
from tidewater.sources import read_table
from tidewater.sources.files import parse_sensor_lines, under, write_quarantine

__all__ = ["word_count_files", "word_count_running", "word_clock_tumble_counts", "word_clock_sliding_counts",
           "word_upper_function", "water_lines_parse", "water_lines_key_sum", "water_csv_range_export"]

WORDS_PREFIX = "landing/words/"
WATER_PREFIX = "landing/water/"
EXPORT_FROM_ID = "sensor_2"


def word_occurrences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word of the word files with its line, position and arrival time."""
    lines = under(read_table(spark, base_dir, "file_lines"), WORDS_PREFIX)
    return words_of_lines(lines, keep=("line_id", "arrived_at"))


def word_count_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts over the word files."""
    return word_occurrences(spark, base_dir).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every occurrence with its word's count so far, in the order
    ``(arrived_at, line_id, pos)``.  Frequent words are split into time
    ranges by the skew-safe prefix count."""
    occ = word_occurrences(spark, base_dir)
    res = running_aggregates(occ, ["word"], ["arrived_at", "line_id", "pos"], {"n": ("count", F.lit(1))})
    return res.select("line_id", "pos", "word", "n")


def word_clock_tumble_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """10 s arrival-clock word counts."""
    res = time_window_aggregate(word_occurrences(spark, base_dir), ["word"], F.col("arrived_at"), "10 seconds",
                                {"n": F.count(F.lit(1))})
    return res.select("word", "window_start", "window_end", "n")


def word_clock_sliding_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """6 s / 3 s arrival-clock word counts."""
    res = time_window_aggregate(word_occurrences(spark, base_dir), ["word"], F.col("arrived_at"), "6 seconds",
                                {"n": F.count(F.lit(1))}, slide="3 seconds")
    return res.select("word", "window_start", "window_end", "n")


def word_upper_function(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upper-case every word through the registered SQL function."""
    fn = register_upper(spark)
    words = word_occurrences(spark, base_dir).select("line_id", "pos", "word")
    return spark.sql(f"SELECT line_id, pos, word, {fn}(word) AS upper_word FROM {{w}}", w=words)


def water_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensor CSV lines as typed readings, each with its status."""
    return parse_sensor_lines(under(read_table(spark, base_dir, "file_lines"), WATER_PREFIX))


def water_lines_parse(spark: SparkSession, base_dir: str, bad_dir: str | None = None) -> DataFrame:
    """Sensor CSV lines to typed readings; bad lines are also written to ``bad_dir``, or else to the scratch folder."""
    parsed = water_lines(spark, base_dir)
    write_quarantine(parsed, bad_dir or scratch_path(spark, "bad-lines"))
    return parsed


def water_lines_key_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level total per sensor from the landing files."""
    good = water_lines(spark, base_dir).where(F.col("status") == "ok")
    return good.groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("vc").cast("long")).alias("vc_sum"))


def range_export_rows(good: DataFrame, from_id: str = EXPORT_FROM_ID) -> DataFrame:
    """Readings with ``id >= from_id`` (text order) and their ``id|ts|vc`` line."""
    kept = good.where(F.col("id") >= F.lit(from_id))
    return kept.select("line_id", "id", "ts", "vc",
                       F.concat_ws("|", "id", F.col("ts").cast("string"), F.col("vc").cast("string")).alias("out_line"))


def water_csv_range_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write readings from sensor_2 upward as pipe-separated text files without header, and return them with their lines.

    The files go to ``out_dir``, or else to the scratch folder.
    """
    rows = range_export_rows(water_lines(spark, base_dir).where(F.col("status") == "ok"))
    write_lines(rows, "out_line", out_dir or scratch_path(spark, "range-export"), mode="errorifexists")
    return rows


_WORDS = """
WITH lines AS (SELECT line_id, arrived_at, value FROM file_lines WHERE starts_with(path, 'landing/words/')),
     toks AS (SELECT line_id, arrived_at, unnest(list_filter(string_split(value, ' '), lambda x: x <> '')) AS word,
                     unnest(range(1, len(list_filter(string_split(value, ' '), lambda x: x <> '')) + 1)) AS pos
              FROM lines)
"""
WORD_COUNT_FILES_SQL = _WORDS + "SELECT word, count(*) AS n FROM toks GROUP BY word"
WORD_COUNT_RUNNING_SQL = _WORDS + """
SELECT line_id, CAST(pos AS INTEGER) AS pos, word,
       count(*) OVER (PARTITION BY word ORDER BY arrived_at, line_id, pos) AS n FROM toks
"""
_AT = "epoch_us(arrived_at)"
WORD_CLOCK_TUMBLE_COUNTS_SQL = _WORDS + f"""
SELECT word, make_timestamp({_AT} - {_AT} % 10000000) AS window_start,
       make_timestamp({_AT} - {_AT} % 10000000 + 10000000) AS window_end, count(*) AS n
FROM toks GROUP BY ALL
"""
WORD_CLOCK_SLIDING_COUNTS_SQL = _WORDS + f"""
, w AS (SELECT word, {_AT} - {_AT} % 3000000 AS s FROM toks
        UNION ALL SELECT word, {_AT} - {_AT} % 3000000 - 3000000 FROM toks)
SELECT word, make_timestamp(s) AS window_start, make_timestamp(s + 6000000) AS window_end, count(*) AS n
FROM w GROUP BY ALL
"""
_WATER = r"""
WITH l AS (SELECT line_id, path, line_no, value, string_split(value, ',') AS p FROM file_lines
           WHERE starts_with(path, 'landing/water/') AND NOT regexp_full_match(value, '\s*')),
     g AS (SELECT *, coalesce(len(p) = 3 AND p[1] <> ''
                     AND regexp_full_match(p[2], '[+-]?[0-9]+') AND regexp_full_match(p[3], '[+-]?[0-9]+')
                     AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL,
                     false) AS good FROM l),
     parsed AS (SELECT line_id, path, line_no,
                       CASE WHEN good THEN p[1] END AS id,
                       CASE WHEN good THEN CAST(p[2] AS BIGINT) END AS ts,
                       CASE WHEN good THEN CAST(p[3] AS INTEGER) END AS vc,
                       CASE WHEN good THEN 'ok' ELSE 'bad' END AS status FROM g)
"""
WATER_LINES_PARSE_SQL = _WATER + "SELECT * FROM parsed"
WATER_LINES_KEY_SUM_SQL = _WATER + """
SELECT id, count(*) AS n_rows, CAST(sum(vc) AS BIGINT) AS vc_sum FROM parsed WHERE status = 'ok' GROUP BY id
"""
WATER_CSV_RANGE_EXPORT_SQL = _WATER + """
SELECT line_id, id, ts, vc, id || '|' || ts || '|' || vc AS out_line
FROM parsed WHERE status = 'ok' AND id >= 'sensor_2'
"""
