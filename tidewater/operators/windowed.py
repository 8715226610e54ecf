"""User functions over whole windows of rows.

``process_windows`` hands a caller's function one window at a time: its key,
both bounds, and an iterator over all of its rows in Arrow batches.  Rows are
dealt out by key and window and sorted, so windows spread over the cluster
whatever their keys, and one of any size streams through its task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Output of small windows is gathered until it has about this many rows.
OUTPUT_ROWS = 10_000


@dataclass(frozen=True)
class WindowOf:
    """A window ``[start, end)`` of the rows with one key."""
    key: tuple
    start: datetime
    end: datetime


# Gets a window and its rows in order; returns output batches.
WindowFunction = Callable[[WindowOf, Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]


def run_starts(batch: pa.RecordBatch, by: list[str]) -> np.ndarray:
    """Where runs of rows with equal values in ``by`` begin; null equals null."""
    new = np.zeros(len(batch), dtype=bool)
    new[:1] = True
    for name in by:
        codes = batch.column(name).dictionary_encode(null_encoding="encode").indices.to_numpy()
        new[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(new)


def sorted_groups(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """The groups of rows that are sorted by ``by``, each as its key and its batches, to be read in order."""
    def pieces():
        for batch in batches:
            starts = run_starts(batch, by).tolist()
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                yield tuple(batch.column(name)[start].as_py() for name in by), batch.slice(start, end - start)

    for key, group in groupby(pieces(), key=lambda piece: piece[0]):
        yield key, (batch for _, batch in group)


def _gathered(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    def together() -> list[pa.RecordBatch]:
        tables = [pa.Table.from_batches([batch]) for batch in held]
        return pa.concat_tables(tables, promote_options="default").select(schema.names).cast(schema).combine_chunks().to_batches()

    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= OUTPUT_ROWS:
            yield from together()
            held, rows = [], 0
    if held:
        yield from together()


def process_windows(df: DataFrame, keys: list[str], time: Column, size: str, order: list[str],
                    function: WindowFunction, schema: T.StructType | str, slide: str | None = None) -> DataFrame:
    """Apply ``function`` to every window of ``size`` per key, with the window's rows sorted by ``order``.

    ``time`` is a timestamp; windows are aligned to the epoch, and overlap when
    ``slide`` is shorter than ``size``.  The function returns batches with the
    columns of ``schema``, or none.  It need not read all rows.
    """
    window = F.window(time, size, slide) if slide else F.window(time, size)
    by = [*keys, "window_start"]
    arrow_schema = to_arrow_schema(df.sparkSession.createDataFrame([], schema).schema)
    rows = df.select("*", window.alias("_window")).select(*df.columns, F.col("_window.start").alias("window_start"), F.col("_window.end").alias("window_end"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results():
            for group, own in sorted_groups(batches, [*by, "window_end"]):
                yield from function(WindowOf(group[:-2], group[-2], group[-1]), own)

        return _gathered(results(), arrow_schema)

    return rows.repartition(*by).sortWithinPartitions(*by, *order).mapInArrow(run, schema)
