"""A table of keyed messages with history, kept in files: which value a key had, from when to when.

A topic's messages say that a key has a value from now on, or with a null value
that it is gone.  The table is a base and the changes since, merged when it is
read.  Each batch of messages is stored under its number, so a batch that
arrives again changes nothing, and late messages find their place in time.
Compacting writes a new base; older files stay for readers that still use them.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.sequence import with_neighbors
from tidewater.streaming.runner import run_available_batches

KEY = ["topic", "msg_key"]
ORDER = ["ts", "partition", "offset"]
MESSAGES = T.StructType([T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
                         T.StructField("msg_key", T.StringType()), T.StructField("value", T.StringType()), T.StructField("ts", T.TimestampType())])


def turning_messages(messages: DataFrame) -> DataFrame:
    """The messages that give their key another value than the one before, or take it away."""
    before = with_neighbors(messages, KEY, ORDER, ["offset", "value"], [-1])
    return before.where(F.col("prev1_offset").isNull() | ~F.col("value").eqNullSafe(F.col("prev1_value"))).select(*messages.columns)


class KeyHistory:
    """The stored table in ``folder``, which must be shared."""

    def __init__(self, folder: str):
        self.folder = folder

    def run(self, messages: DataFrame) -> None:
        """Take in what is available of a stream of messages; run again, it goes on where it was."""
        run_available_batches(messages, self.add, f"{self.folder}/progress")

    def add(self, messages: DataFrame, number: int) -> None:
        """Store a batch of messages under its number; an earlier attempt's copies count once.  Messages without a key are left out."""
        messages.select(*MESSAGES.names).where("msg_key is not null").write.mode("append").parquet(f"{self.folder}/changes/batch={number}")

    def _base(self, spark: SparkSession) -> tuple[int, str | None]:
        """The last batch that the newest base covers, and the base's path."""
        try:
            newest = spark.read.schema("batch bigint, path string").json(f"{self.folder}/bases").orderBy(F.desc("batch")).first()
        except AnalysisException:
            newest = None
        return (newest.batch, newest.path) if newest else (-1, None)

    def messages(self, spark: SparkSession) -> DataFrame:
        """All messages that count, each once."""
        covered, base = self._base(spark)
        rows = (spark.read.schema(T.StructType([*MESSAGES, T.StructField("batch", T.LongType())])).parquet(f"{self.folder}/changes")
                .where(F.col("batch") > covered).drop("batch"))
        if base:
            rows = rows.unionByName(spark.read.schema(MESSAGES).parquet(base))
        return rows.dropDuplicates(["topic", "partition", "offset"])

    def compact(self, spark: SparkSession, settled: datetime | None = None) -> None:
        """Merge all changes into a new base, sorted by key.

        No message from before ``settled`` will come any more: of those, only
        the ones that change their key's value are kept.
        """
        covered, _ = self._base(spark)
        last = (spark.read.schema(T.StructType([*MESSAGES, T.StructField("batch", T.LongType())])).parquet(f"{self.folder}/changes").agg(F.max("batch")).first()[0])
        if last is None or last <= covered:
            return
        rows = self.messages(spark)
        if settled is not None:
            rows = turning_messages(rows).unionByName(rows.where(F.col("ts") >= F.lit(settled))).dropDuplicates(["topic", "partition", "offset"])
        path = f"{self.folder}/base-{uuid.uuid4().hex}"
        rows.repartitionByRange(*KEY, *ORDER).sortWithinPartitions(*KEY, *ORDER).write.parquet(path)
        # Readers turn to the new base once it is complete.
        spark.createDataFrame([(last, path)], "batch bigint, path string").coalesce(1).write.mode("append").json(f"{self.folder}/bases")

    def periods(self, spark: SparkSession) -> DataFrame:
        """One row per time that a key had a value: the message that began it, ``valid_from`` and ``valid_to`` (null if it still has)."""
        ends = with_neighbors(turning_messages(self.messages(spark)), KEY, ORDER, ["ts"], [1])
        return ends.where("value is not null").select("topic", "partition", "offset", "msg_key", "value", F.col("ts").alias("valid_from"), F.col("next1_ts").alias("valid_to"))

    def current(self, spark: SparkSession) -> DataFrame:
        """``topic, msg_key, value`` of the keys that have one now."""
        return self.periods(spark).where("valid_to is null").select("topic", "msg_key", "value")
