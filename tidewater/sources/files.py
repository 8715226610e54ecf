"""Text landing folders: lines of files, word files and sensor CSV files.

The line table has one row per line: ``line_id, path, line_no, value,
arrived_at``.  ``read_text_folder`` produces the same shape from a folder of
real text files, batch or stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.topics import INTEGER_PATTERN

BLANK_PATTERN = r"^\s*$"


def under(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of files whose path starts with ``prefix``."""
    return lines.where(F.col("path").startswith(prefix))


def parse_sensor_lines(lines: DataFrame) -> DataFrame:
    """Parse ``id,ts,vc`` lines into typed readings, keeping bad lines apart.

    Blank lines are skipped.  A line is good when it splits on commas into
    exactly three fields: a non-empty id (kept as written) and ts and vc,
    each an optionally signed decimal integer without spaces that fits
    bigint (ts) or int (vc).  Bad lines keep their path and line number and
    have null fields.
    """
    kept = lines.where(~F.col("value").rlike(BLANK_PATTERN))
    parts = F.split(F.col("value"), ",", -1)
    ts_txt, vc_txt = F.try_element_at(parts, F.lit(2)), F.try_element_at(parts, F.lit(3))
    ts_val, vc_val = ts_txt.try_cast("bigint"), vc_txt.try_cast("int")
    good = F.coalesce(
        (F.size(parts) == 3) & (F.try_element_at(parts, F.lit(1)) != "")
        & ts_txt.rlike(INTEGER_PATTERN) & vc_txt.rlike(INTEGER_PATTERN)
        & ts_val.isNotNull() & vc_val.isNotNull(), F.lit(False))
    return kept.select(
        "line_id", "path", "line_no",
        F.when(good, F.try_element_at(parts, F.lit(1))).alias("id"),
        F.when(good, ts_val).alias("ts"),
        F.when(good, vc_val).alias("vc"),
        F.when(good, F.lit("ok")).otherwise(F.lit("bad")).alias("status"))


def read_text_folder(spark: SparkSession, folder: str, streaming: bool = False,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files in ``folder``: ``path``, ``value`` and the
    file's modification time as ``arrived_at``.  As a stream, new files are
    picked up as they land and a checkpoint remembers the files already read.
    """
    if streaming:
        reader = spark.readStream.format("text")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        df = reader.load(folder)
    else:
        df = spark.read.format("text").load(folder)
    return df.select(F.col("_metadata.file_path").alias("path"), "value",
                     F.col("_metadata.file_modification_time").alias("arrived_at"))


def read_delimited(spark: SparkSession, path: str, schema, sep: str = ",", streaming: bool = False,
                   header: bool = False) -> DataFrame:
    """A delimited text file (or folder) as a typed table with a declared schema."""
    reader = spark.readStream if streaming else spark.read
    return (reader.schema(schema).option("sep", sep).option("header", str(header).lower())
            .option("mode", "PERMISSIVE").csv(path))


def write_quarantine(parsed: DataFrame, path: str, mode: str = "append") -> None:
    """Write the bad lines (path, line number, line id) to a quarantine table."""
    (parsed.where(F.col("status") == "bad").select("line_id", "path", "line_no")
     .write.mode(mode).parquet(path))
