"""User-written sinks: an object opened once per partition, fed the
partition's rows as Arrow record batches, and closed at the end (also on
failure).  Stores that can hold rows back until a job is complete are better
served by ``sinks.staged``, which delivers exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class PartitionSink:
    """Subclass: ``open(partition_id)``, ``write(batch)`` and ``close(error)``.

    ``batch`` is a ``pyarrow.RecordBatch`` of the frame's columns.
    """

    def open(self, partition_id: int) -> None:
        pass

    def write(self, batch: pa.RecordBatch) -> None:
        raise NotImplementedError

    def close(self, error: BaseException | None) -> None:
        pass


def write_with(df: DataFrame, factory: Callable[[], PartitionSink]) -> int:
    """Send every row of ``df`` through a sink made by ``factory``, one sink
    per partition, and return the number of rows sent.  Delivery is at least
    once: a retried task sends its rows again, so targets should be
    idempotent by key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        ctx = TaskContext.get()
        sink = factory()
        sink.open(ctx.partitionId() if ctx else 0)
        error, sent = None, 0
        try:
            for batch in batches:
                if batch.num_rows:
                    sink.write(batch)
                    sent += batch.num_rows
        except BaseException as exc:
            error = exc
            raise
        finally:
            sink.close(error)
        yield pa.RecordBatch.from_pydict({"rows": [sent]}, schema=pa.schema([("rows", pa.int64())]))

    total = df.mapInArrow(run, "rows long").agg(F.sum("rows")).first()[0]
    return int(total or 0)
