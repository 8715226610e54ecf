"""User functions that fold each key's rows in order, in parallel.

A fold is associative but need not be commutative: the accumulator of a stretch
of rows is combined from those of its first and its second part.  So rows are
folded as a prefix scan.  Hot keys are cut into ranges of the order, the
ranges' totals are combined in order, and every range starts from the total of
those before it.  Within a task all rows of a batch are folded together, in as
many steps as the logarithm of their number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.sequence import CHUNK, HOT, SplitOptions, with_chunks
from tidewater.operators.windowed import run_starts

Accumulators = dict[str, np.ndarray]


@dataclass
class OrderedFold:
    """A user fold, given as steps over many rows at once.

    * ``lift(rows)``: the accumulator of each row by itself, from a frame with the columns ``reads``;
    * ``combine(left, right)``: accumulators of two neighbouring stretches, pair by pair, become that of both; ``left`` comes first;
    * ``fields``: the accumulator's fields, each ``bigint`` or ``double`` and never null.
    """
    reads: list[str]
    fields: dict[str, str]
    lift: Callable[[pd.DataFrame], Accumulators]
    combine: Callable[[Accumulators, Accumulators], Accumulators]

    def lifted(self, rows: pd.DataFrame) -> Accumulators:
        kinds = {"bigint": np.int64, "double": np.float64}
        return {name: np.asarray(values).astype(kinds[self.fields[name]]) for name, values in self.lift(rows).items()}

    def scan(self, values: Accumulators, starts: np.ndarray) -> Accumulators:
        """Fold every run of rows from its start up to each row; ``starts`` are the runs' first rows."""
        count = len(next(iter(values.values())))
        at = np.arange(count) - np.repeat(starts, np.diff(np.append(starts, count)))  # place within the run
        step = 1
        while step <= at.max(initial=0):
            later = np.flatnonzero(at >= step)
            joined = self.combine({name: v[later - step] for name, v in values.items()}, {name: v[later] for name, v in values.items()})
            values = {name: v.copy() for name, v in values.items()}
            for name, v in joined.items():
                values[name][later] = v
            step *= 2
        return values

    def after(self, carried: tuple, values: Accumulators, rows: int) -> None:
        """Put an earlier stretch's accumulator before the first ``rows`` rows, which are already folded."""
        left = {name: np.full(rows, value) for name, value in zip(self.fields, carried)}
        for name, v in self.combine(left, {name: v[:rows] for name, v in values.items()}).items():
            values[name][:rows] = v


def _folded(rows: DataFrame, by: list[str], order: list[str], fold: OrderedFold, last_only: bool = False) -> DataFrame:
    """Rows with the accumulator of their group so far, or of each group's last row alone.

    Rows whose ``_given`` is true bring accumulators of their own.
    """
    names = list(fold.fields)
    kept = by if last_only else [c for c in rows.columns if c not in names]
    schema = T.StructType([rows.schema[c] for c in kept] + [rows.schema[name] for name in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, carried, held = None, None, None
        for batch in batches:
            if not len(batch):
                continue
            given = batch.column("_given").to_numpy(zero_copy_only=False)
            values = {name: batch.column(name).fill_null(0).to_numpy().copy() for name in names}
            own = batch.filter(pa.array(~given)) if given.any() else batch
            if len(own):
                for name, v in fold.lifted(own.select(fold.reads).to_pandas()).items():
                    values[name][~given] = v
            starts = run_starts(batch, by)
            values = fold.scan(values, starts)
            ends = np.append(starts[1:], len(batch))
            if key == [batch.column(name)[0].as_py() for name in by]:
                fold.after(carried, values, ends[0])
            elif held is not None:
                yield held
            key = [batch.column(name)[len(batch) - 1].as_py() for name in by]
            carried = tuple(values[name][-1] for name in names)
            out = pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array(values[name]) for name in names)], schema.names)
            if last_only:
                if len(ends) > 1:
                    yield out.take(pa.array(ends[:-1] - 1))
                held = out.slice(len(out) - 1)
            else:
                yield out
        if held is not None:
            yield held

    return rows.repartition(*by).sortWithinPartitions(*by, F.desc("_given"), *order).mapInArrow(run, schema)


def _prepared(df: DataFrame, fold: OrderedFold, given: bool) -> DataFrame:
    empty = {} if given else {name: F.lit(None).cast(kind) for name, kind in fold.fields.items()}
    return df.withColumns({**empty, "_given": F.lit(given)})


def _range_totals(base: DataFrame, keys: list[str], order: list[str], fold: OrderedFold) -> DataFrame:
    """For each key and range, the accumulator of all rows up to the range's end."""
    columns = list(dict.fromkeys([*keys, CHUNK, *order, *fold.reads]))
    totals = _folded(_prepared(base.select(*columns), fold, False), [*keys, CHUNK], order, fold, last_only=True)
    return _folded(_prepared(totals, fold, True), keys, [CHUNK], fold)


def running_fold(df: DataFrame, keys: list[str], order: list[str], fold: OrderedFold, opts: SplitOptions | None = None) -> DataFrame:
    """Every row with the accumulator over its key's rows up to it, as the columns ``fold.fields``.

    The order must be total (end it with a unique column).
    """
    base = with_chunks(df, keys, order[0], opts)
    following = F.lead(CHUNK).over(Window.partitionBy(*keys).orderBy(CHUNK))
    carries = _range_totals(base.where(HOT), keys, order, fold).withColumn(CHUNK, following).where(F.col(CHUNK).isNotNull())
    rows = _prepared(base.drop(HOT), fold, False).unionByName(_prepared(carries.select(*keys, CHUNK, *fold.fields), fold, True), allowMissingColumns=True)
    return _folded(rows, [*keys, CHUNK], order, fold).where("not _given").select(*df.columns, *fold.fields)


def group_fold(df: DataFrame, keys: list[str], order: list[str], fold: OrderedFold, opts: SplitOptions | None = None) -> DataFrame:
    """One row per key with the accumulator over all of its rows in order."""
    totals = _range_totals(with_chunks(df, keys, order[0], opts), keys, order, fold)
    last = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(CHUNK)))
    return totals.withColumn("_last", last).where("_last = 1").select(*keys, *fold.fields)
