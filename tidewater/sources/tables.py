"""Typed readers for the event tables stored as Parquet.

Each table lives at ``<base_dir>/<name>.parquet``.  Readers always pass the
declared schema, so a column pruned by a query is never read, and filters on
the returned frame reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.schemas import TABLES
from tidewater.session import ensure_utc


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The whole table ``name`` as a batch frame with its declared schema."""
    ensure_utc(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``name`` as a stream of its files.

    The table is one Parquet file or a folder of part files; part files that
    land in the folder later are picked up too.
    """
    ensure_utc(spark)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a pattern the path matches a single file as well as a folder.
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parquet*")


def read_landing_stream(spark: SparkSession, folder: str, name: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files of table ``name`` landing anywhere
    under ``folder`` (sub-folders included), with the table's schema."""
    ensure_utc(spark)
    reader = spark.readStream.schema(TABLES[name]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
