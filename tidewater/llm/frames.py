"""Frame helpers shared by the corpus operators: written intermediate tables, checked broadcasts, bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from tidewater.session import scratch_path

# A side of at most this many bytes is broadcast; beyond it, both sides are shuffled.
BROADCAST_BYTES = 32 * 1024 * 1024


def saved(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write a frame as Parquet in the cluster's shared scratch folder and read it back.

    Later steps start from the files, so nothing before them runs again when
    an executor is lost, or when several steps need the rows.  ``options`` go
    to the Parquet writer.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_checked(left: DataFrame, right: DataFrame, on: list[str], how: str, row_bytes: int) -> DataFrame:
    """Join with ``right`` broadcast if its counted rows fit ``BROADCAST_BYTES``, and shuffled otherwise.

    ``right`` should be a written table, since it is counted first.
    """
    fits = right.count() * row_bytes <= BROADCAST_BYTES
    return left.join(F.broadcast(right) if fits else right, on, how)


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 2 * 1024 * 1024) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of a piece hold about ``max_bytes``; a longer text stands alone.

    Memory that is free after a batch goes back to the system, since Spark uses a Python worker for many stages.
    """
    for batch in batches:
        start, held = 0, 0
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        for i, size in enumerate(sizes):
            if held and held + size > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)
        del batch, sizes
        pa.default_memory_pool().release_unused()
