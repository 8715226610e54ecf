"""Sensor analyses that run user functions, keep state across batches, or store tables.

Readings are described in ``plans.sensors``.  Functions ending in ``_stream``
take a streaming frame of readings in arrival order and return or write the
same rows as the batch analysis.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.changelog import grouped_changes, records
from tidewater.operators.folds import OrderedFold, running_fold
from tidewater.operators.sequence import with_neighbors
from tidewater.operators.windowed import WindowOf, process_windows
from tidewater.plans.sensors import PATTERN_LEVEL, readings
from tidewater.schemas import SENSOR_READINGS
from tidewater.session import scratch_path
from tidewater.sources import read_table_stream
from tidewater.streaming.folds import running_fold_stream
from tidewater.streaming.patterns import StrictPatternJob
from tidewater.streaming.processors import previous_row
from tidewater.streaming.runner import run_available_batches

__all__ = ["sensor_window_outliers", "sensor_pattern_strict_stream", "sensor_daily_rise", "sensor_band_changelog", "sensor_hourly_report"]

OUTLIER_DISTANCE = 10
PATTERN_DELAY_SECONDS = 7200
BAND_WIDTH = 10


# -- readings that stand out from their window --------------------------------

class LevelOutliers:
    """Window function: the readings further than ``distance`` from their window's median level."""

    schema = "seq bigint, id string, window_start timestamp, window_end timestamp, vc int, vc_median double"

    def __init__(self, distance: float = OUTLIER_DISTANCE):
        self.distance = distance

    def __call__(self, window: WindowOf, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(batch.column("seq").to_numpy(), batch.column("vc").to_numpy()) for batch in (b.filter(b.column("vc").is_valid()) for b in rows)]
        seq, levels = (np.concatenate(column) for column in zip(*parts))
        if not len(levels):
            return
        median = float(np.median(levels))
        out = np.abs(levels - median) > self.distance
        if out.any():
            same = {"id": window.key[0], "window_start": window.start, "window_end": window.end, "vc_median": median}
            yield pa.RecordBatch.from_pydict({"seq": seq[out], "vc": levels[out], **{name: [value] * int(out.sum()) for name, value in same.items()}})


def sensor_window_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings more than 10 away from the median of their sensor's 10 s window of the arrival clock."""
    rows = readings(spark, base_dir).select("seq", "id", "vc", "ingest_time")
    return process_windows(rows, ["id"], F.col("ingest_time"), "10 seconds", ["seq"], LevelOutliers(), LevelOutliers.schema)


# -- three high readings in a row, on a stream ---------------------------------

def strict_pattern_job(folder: str) -> StrictPatternJob:
    """The stream job that finds three directly consecutive readings above 30; its state and results lie in ``folder``."""
    high = F.col("vc") > PATTERN_LEVEL
    return StrictPatternJob(folder, SENSOR_READINGS, keys=["id"], flags=[high] * 3, out_fields=["seq", "ts"], delay_seconds=PATTERN_DELAY_SECONDS)


def sensor_pattern_strict_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three directly consecutive readings above 30, found on a stream that tolerates two hours of disorder.

    Later readings go to a side output of the job and are not matched.
    """
    job = strict_pattern_job(scratch_path(spark, "strict-pattern"))
    job.run(read_table_stream(spark, base_dir, "sensor_readings"))
    job.close(spark)
    return job.matches(spark).select("id", "seq1", "seq2", "seq3", "ts1", "ts3")


# -- largest rise of the day ----------------------------------------------------

_NO_LEVEL = 1 << 40  # beyond every level


def _lift_level(rows: pd.DataFrame) -> dict[str, np.ndarray]:
    known = rows["vc"].notna().to_numpy()
    level = rows["vc"].fillna(0).to_numpy()
    return {"levels": known, "low": np.where(known, level, _NO_LEVEL), "high": np.where(known, level, -_NO_LEVEL), "best": np.zeros(len(rows))}


def _join_rises(left: dict[str, np.ndarray], right: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    # The largest rise lies in one part, or leads from the left part's lowest level to the right part's highest.
    across = np.maximum(right["high"] - left["low"], 0)
    return {"levels": left["levels"] + right["levels"], "low": np.minimum(left["low"], right["low"]), "high": np.maximum(left["high"], right["high"]),
            "best": np.maximum(np.maximum(left["best"], right["best"]), across)}


LARGEST_RISE = OrderedFold(["vc"], dict.fromkeys(("levels", "low", "high", "best"), "bigint"), _lift_level, _join_rises)


def _with_day(rows: DataFrame) -> DataFrame:
    return rows.select("seq", "id", F.to_date(F.timestamp_seconds("ts")).alias("day"), "vc")


def _rises(folded: DataFrame) -> DataFrame:
    return folded.select("seq", "id", "day", "vc", F.when(F.col("levels") > 0, F.col("best")).alias("rise"))


def sensor_daily_rise(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading with the largest rise of its sensor's level so far that day, in arrival order."""
    return _rises(running_fold(_with_day(readings(spark, base_dir)), ["id", "day"], ["seq"], LARGEST_RISE))


def sensor_daily_rise_stream(stream: DataFrame) -> DataFrame:
    """``sensor_daily_rise`` on a stream; the state holds four numbers per sensor and day."""
    return _rises(running_fold_stream(_with_day(stream), ["id", "day"], ["seq"], LARGEST_RISE))


# -- sensors per band of level ---------------------------------------------------

def _moves(rows: DataFrame, previous: str) -> DataFrame:
    """How each reading changes the bands: ``seq, move, band, n, vc_sum``; move 1 is the band it leaves or stays in."""
    vc, before = F.col("vc").cast("long"), F.col(previous).cast("long")
    band, band_before = F.floor(vc / BAND_WIDTH).cast("int"), F.floor(before / BAND_WIDTH).cast("int")

    def move(number: int, to: Column, n: int, by: Column) -> Column:
        return F.struct(F.lit(number).alias("move"), to.alias("band"), F.lit(n).cast("long").alias("n"), by.alias("vc_sum"))

    moves = (F.when(before.isNull(), F.array(move(2, band, 1, vc))).when(band == band_before, F.array(move(1, band, 0, vc - before)))
             .otherwise(F.array(move(1, band_before, -1, -before), move(2, band, 1, vc))))
    return rows.select("seq", F.inline(moves))


def _numbered(log: DataFrame) -> DataFrame:
    """Number the records of each reading from 1: first those of the band that it leaves."""
    number = F.row_number().over(Window.partitionBy("seq").orderBy("move", "part"))
    return log.select("seq", number.alias("ord"), "op", "band", "n", "vc_sum")


def sensor_band_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The number of sensors and the sum of their levels per band of ten levels, as change records in arrival order."""
    known = readings(spark, base_dir).where("vc is not null").select("seq", "id", "vc")
    moves = _moves(with_neighbors(known, ["id"], ["seq"], ["vc"], [-1]), "prev1_vc")
    return _numbered(grouped_changes(moves, ["band"], ["seq", "move"], ["vc_sum"]))


BAND_TOTALS = OrderedFold(["n", "vc_sum"], {"total_n": "bigint", "total_vc_sum": "bigint"},
                          lambda rows: {"total_n": rows["n"], "total_vc_sum": rows["vc_sum"]},
                          lambda left, right: {name: left[name] + right[name] for name in left})


def run_band_changelog_stream(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Write ``sensor_band_changelog`` from a stream, a folder per micro-batch.

    Two chained steps keep state: the last level of each sensor, and the last
    row of each band.
    """
    moves = _moves(previous_row(stream.where("vc is not null").select("seq", "id", "vc"), ["id"], ["seq"], ["vc"]), "prev_vc")
    totals = running_fold_stream(moves, ["band"], ["seq", "move"], BAND_TOTALS)
    made = records(F.col("total_n"), F.col("n"), {"vc_sum": (F.col("total_vc_sum"), F.col("vc_sum"))})
    log = totals.select("seq", "move", "band", F.posexplode(made).alias("part", "record")).select("seq", "move", "band", "part", "record.op", "record.n", "record.vc_sum")
    run_available_batches(log, lambda batch, epoch: _numbered(batch).write.mode("overwrite").parquet(f"{out_dir}/epoch={epoch}"), checkpoint)


# -- cleaned readings and their hourly report ------------------------------------

def cleaned_readings(rows: DataFrame) -> DataFrame:
    """``id, ts, vc, seq, copies``: readings under their clean id, each once, with the number of copies left out."""
    clean = F.lower(F.trim("id"))
    return rows.groupBy(clean.alias("id"), "ts", "vc").agg(F.min("seq").alias("seq"), (F.count("*") - 1).alias("copies"))


def sensor_hourly_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Levels per sensor and hour, from readings cleaned of copies and misspelt ids, which are kept as a table."""
    path = scratch_path(spark, "clean-readings")
    cleaned_readings(readings(spark, base_dir)).write.parquet(path)
    last = F.max_by("vc", F.when(F.col("vc").isNotNull(), F.struct("ts", "seq")))
    return (spark.read.schema("id string, ts bigint, vc int, seq bigint, copies bigint").parquet(path)
            .groupBy("id", F.timestamp_seconds(F.col("ts") - F.pmod("ts", F.lit(3600))).alias("hour_start"))
            .agg(F.count("*").alias("n"), F.count_if(F.col("vc").isNull()).alias("n_missing"), F.sum("copies").alias("n_copies"),
                 F.min("vc").alias("vc_min"), F.max("vc").alias("vc_max"), F.avg("vc").alias("vc_avg"), last.alias("vc_last")))


SENSOR_WINDOW_OUTLIERS_SQL = """
WITH w AS (SELECT *, time_bucket(INTERVAL 10 SECOND, ingest_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start FROM sensor_readings),
     m AS (SELECT *, median(vc) OVER (PARTITION BY id, window_start) AS vc_median FROM w)
SELECT seq, id, window_start, window_start + INTERVAL 10 SECOND AS window_end, vc, vc_median FROM m WHERE abs(vc - vc_median) > 10
"""
SENSOR_PATTERN_STRICT_STREAM_SQL = """
WITH l AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ts AS late FROM sensor_readings),
     n AS (SELECT id, seq AS seq1, lead(seq) OVER w AS seq2, lead(seq, 2) OVER w AS seq3, ts AS ts1, lead(ts, 2) OVER w AS ts3,
                  vc, lead(vc) OVER w AS vc2, lead(vc, 2) OVER w AS vc3
           FROM l WHERE late IS NULL OR late <= 7200 WINDOW w AS (PARTITION BY id ORDER BY ts, seq))
SELECT id, seq1, seq2, seq3, ts1, ts3 FROM n WHERE vc > 30 AND vc2 > 30 AND vc3 > 30
"""
SENSOR_DAILY_RISE_SQL = """
WITH d AS (SELECT seq, id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day, vc FROM sensor_readings),
     l AS (SELECT *, min(vc) OVER (PARTITION BY id, day ORDER BY seq) AS low FROM d)
SELECT seq, id, day, vc, CAST(max(vc - low) OVER (PARTITION BY id, day ORDER BY seq) AS BIGINT) AS rise FROM l
"""
SENSOR_BAND_CHANGELOG_SQL = """
WITH p AS (SELECT seq, vc, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS old FROM sensor_readings WHERE vc IS NOT NULL),
     b AS (SELECT *, CAST(floor(vc / 10.0) AS INTEGER) AS band, CAST(floor(old / 10.0) AS INTEGER) AS old_band FROM p),
     m AS (SELECT seq, 1 AS move, band, 0 AS dn, vc - old AS ds FROM b WHERE band = old_band
           UNION ALL SELECT seq, 1, old_band, -1, -old FROM b WHERE band <> old_band
           UNION ALL SELECT seq, 2, band, 1, vc FROM b WHERE old IS NULL OR band <> old_band),
     t AS (SELECT *, sum(dn) OVER w AS n, sum(ds) OVER w AS s FROM m WINDOW w AS (PARTITION BY band ORDER BY seq, move)),
     r AS (SELECT seq, move, 1 AS part, '-U' AS op, band, n - dn AS n, s - ds AS s FROM t WHERE n > 0 AND n > dn AND (dn <> 0 OR ds <> 0)
           UNION ALL SELECT seq, move, 2, '+U', band, n, s FROM t WHERE n > 0 AND n > dn AND (dn <> 0 OR ds <> 0)
           UNION ALL SELECT seq, move, 1, '-D', band, n - dn, s - ds FROM t WHERE n = 0
           UNION ALL SELECT seq, move, 1, '+I', band, n, s FROM t WHERE n = dn AND n > 0)
SELECT seq, row_number() OVER (PARTITION BY seq ORDER BY move, part) AS ord, op, band, CAST(n AS BIGINT) AS n, CAST(s AS BIGINT) AS vc_sum FROM r
"""
SENSOR_HOURLY_REPORT_SQL = """
WITH c AS (SELECT lower(trim(id, ' ')) AS id, ts, vc, min(seq) AS seq, count(*) - 1 AS copies FROM sensor_readings GROUP BY ALL)
SELECT id, make_timestamp((ts - (ts % 3600 + 3600) % 3600) * 1000000) AS hour_start, count(*) AS n, count(*) FILTER (vc IS NULL) AS n_missing,
       CAST(sum(copies) AS BIGINT) AS n_copies, min(vc) AS vc_min, max(vc) AS vc_max, avg(vc) AS vc_avg, arg_max(vc, (ts, seq)) FILTER (vc IS NOT NULL) AS vc_last
FROM c GROUP BY id, hour_start
"""
