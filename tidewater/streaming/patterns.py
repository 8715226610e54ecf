"""A strict pattern over an arriving log, with late rows in a side output and an end that closes the stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.streaming.lateness import tag_lateness_stream
from tidewater.streaming.runner import run_available
from tidewater.streaming.sequences import pattern_schema, strict_pattern_stream

# Event time of the marker that closes a stream, and its place in the order of arrival: 2262, the last year of pandas' timestamps.
END_OF_TIME = 9_214_646_400


class StrictPatternJob:
    """Finds rows that directly follow each other and each meet a flag, as input lands.

    Rows have ``seq``, which orders them by arrival, and the event time ``ts``
    in epoch seconds.  A row is late if an earlier row of any key has an event
    time more than the delay larger.  ``run`` takes in what is available, as
    often as input lands: it tags rows as late or not, writes both kinds to
    folders of their own, and matches those that are not late.  ``close`` ends
    the stream with a marker, which brings out all complete matches.

    Everything lies in ``folder``, which must be shared, so a stopped job goes
    on where it was.
    """

    def __init__(self, folder: str, rows: T.StructType, keys: list[str], flags: list[Column], out_fields: list[str], delay_seconds: int):
        self.folder, self.rows, self.keys, self.flags, self.out_fields, self.delay = folder, rows, keys, flags, out_fields, delay_seconds

    def run(self, stream: DataFrame) -> None:
        """Take in the rows that are available."""
        # With windows of one second, a row is on time up to the delay itself.
        tag_lateness_stream(stream, "seq", "ts", 1, self.delay, 0, f"{self.folder}/kept", f"{self.folder}/late", f"{self.folder}/arrival")
        self._match(stream.sparkSession, {})

    def close(self, spark: SparkSession) -> None:
        """End the stream: rows that land later are no longer matched."""
        self._match(spark, {"ts": END_OF_TIME, "seq": END_OF_TIME})

    def _match(self, spark: SparkSession, marker: dict[str, int]) -> None:
        # Without a marker, the file only makes sure that the folder exists.
        added = [tuple(marker.get(field.name) for field in self.rows)] if marker else []
        spark.createDataFrame(added, self.rows).write.mode("ignore").parquet(f"{self.folder}/kept/{'end' if marker else 'begin'}")
        kept = spark.readStream.schema(self.rows).option("recursiveFileLookup", "true").parquet(f"{self.folder}/kept")
        run_available(strict_pattern_stream(kept, self.keys, self.flags, self.out_fields, f"{self.delay} seconds"), f"{self.folder}/matches", f"{self.folder}/matching")

    def matches(self, spark: SparkSession) -> DataFrame:
        """The matches so far: the keys, then the fields of each row in turn."""
        return spark.read.schema(pattern_schema(self.rows, self.keys, len(self.flags), self.out_fields)).parquet(f"{self.folder}/matches")

    def late_rows(self, spark: SparkSession) -> DataFrame:
        """The rows that came too late."""
        return spark.read.schema(self.rows).option("recursiveFileLookup", "true").parquet(f"{self.folder}/late")
