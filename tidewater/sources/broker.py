"""Message-broker topics read directly (Structured Streaming's Kafka source).

The connector jar must be on the cluster's class path.  The frame has the
landing-table shape (``topic, partition, offset, msg_key, value, ts``), so
every topic parser and job in this library applies unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def as_messages(raw: DataFrame) -> DataFrame:
    """Broker records to the landing-table shape, values as text."""
    return raw.select("topic", "partition", "offset", F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("value"), F.col("timestamp").alias("ts"))


def read_topics(spark: SparkSession, servers: str, topics: str, starting: str = "earliest",
                streaming: bool = True, options: dict[str, str] | None = None) -> DataFrame:
    """Topics of a broker as landing-table rows, as a stream or a batch."""
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics).option("startingOffsets", starting))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return as_messages(reader.load())
