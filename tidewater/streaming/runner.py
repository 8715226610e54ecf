"""Running a streaming query over whatever input is available.

``run_available`` starts a query with the ``availableNow`` trigger: it reads
all input present at start in micro-batches, writes it, records progress in
its checkpoint and stops.  Run again with the same checkpoint, it reads only
what landed since, so a stop and restart neither loses nor repeats rows
(the file sink commits each batch once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from tidewater.session import ensure_state_store


def run_available(stream: DataFrame, sink_dir: str, checkpoint: str, fmt: str = "parquet",
                  output_mode: str = "append", partition_by: list[str] | None = None) -> None:
    """Write ``stream`` to ``sink_dir`` until the available input is consumed."""
    writer = (stream.writeStream.format(fmt).option("path", sink_dir)
              .option("checkpointLocation", checkpoint).outputMode(output_mode)
              .trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_available_batches(stream: DataFrame, handle, checkpoint: str, output_mode: str = "append") -> None:
    """Like ``run_available`` but hands every micro-batch to ``handle(df, epoch_id)``."""
    query = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
             .foreachBatch(handle).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def process_with_state(stream: DataFrame, keys: list[str], processor: StatefulProcessor, schema: T.StructType | str, time_mode: str = "None") -> DataFrame:
    """The rows that ``processor`` gives for each key of ``stream``, on any session."""
    ensure_state_store(stream.sparkSession)
    return stream.groupBy(*keys).transformWithStateInPandas(processor, schema, "Append", time_mode)


def with_ties(delay: str) -> str:
    """A watermark delay that keeps later rows of the largest event time seen: a millisecond more."""
    return f"{delay} 1 millisecond"
