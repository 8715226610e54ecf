"""Running user code inside Spark tasks.

* ``map_with_resource``: a per-row function with open/close hooks that run
  once per partition (the close also runs when the partition fails).
* ``keyed_process``: user code over each key's rows in order, with per-key
  state and event-time timers, for custom logic the built-ins cannot express.
* ``MergeableAccumulator`` / ``aggregate_with``: a user aggregate with
  create/add/merge/result steps, applied as partial accumulators per task
  and merged per group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


class RowResource:
    """Hooks for ``map_with_resource``; subclass and override.

    ``open`` runs before the first row of a partition, ``close`` after the
    last (also on failure).  ``map_batch`` maps a pandas batch of rows.
    """

    def open(self) -> None:
        pass

    def map_batch(self, batch: pd.DataFrame) -> pd.DataFrame:
        return batch

    def close(self) -> None:
        pass


def map_with_resource(df: DataFrame, factory: Callable[[], RowResource], schema: T.StructType | str) -> DataFrame:
    """Map every partition through a resource opened once for it."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = factory()
        resource.open()
        try:
            for batch in batches:
                yield resource.map_batch(batch)
        finally:
            resource.close()

    return df.mapInPandas(run, schema)


class Timers:
    """Event-time timers of the current key: ``register(t)`` and ``delete(t)``."""

    def __init__(self) -> None:
        self.pending: set = set()

    def register(self, when) -> None:
        self.pending.add(when)

    def delete(self, when) -> None:
        self.pending.discard(when)

    def due(self, now) -> list:
        """Pop and return, in time order, the timers at or before ``now``
        (all of them when ``now`` is None)."""
        fired = sorted(t for t in self.pending if now is None or t <= now)
        self.pending.difference_update(fired)
        return fired


class KeyedFunction:
    """User code for ``keyed_process``, called per key in the key's order.

    ``on_row(key, row, state, timers)`` sees each row (a dict) with the
    key's mutable ``state`` dict and its ``timers``; ``on_timer(key, when,
    state, timers)`` runs when the key's event time reaches a registered
    timer, before the row that reaches it, and for every timer still
    pending at the end of input.  Both return an iterable of output dicts.
    """

    def on_row(self, key: tuple, row: dict, state: dict, timers: Timers):
        return ()

    def on_timer(self, key: tuple, when: Any, state: dict, timers: Timers):
        return ()


def keyed_process(df: DataFrame, keys: list[str], order: list[str], fn: KeyedFunction,
                  schema: T.StructType | str, time_col: str) -> DataFrame:
    """Run ``fn`` over each key's rows in ``order`` with state and timers.

    Rows are hash-partitioned by key and sorted within partitions, then
    streamed through ``mapInPandas``: a key's rows arrive as consecutive
    batches and only the current key's state is held, so a key of any size
    is streamed, never collected.  (Arbitrary user code is sequential per
    key, so one key's rows run in one task.)
    """
    arranged = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    out_schema = schema if isinstance(schema, T.StructType) else df.sparkSession.createDataFrame([], schema).schema
    names = out_schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, timers = None, {}, Timers()
        out: list[dict] = []
        for batch in batches:
            for row in batch.to_dict("records"):
                key = tuple(None if pd.isna(row[k]) else row[k] for k in keys)
                if key != current:
                    if current is not None:
                        for t in timers.due(None):
                            out.extend(fn.on_timer(current, t, state, timers))
                    current, state, timers = key, {}, Timers()
                for t in timers.due(row[time_col]):
                    out.extend(fn.on_timer(key, t, state, timers))
                out.extend(fn.on_row(key, row, state, timers))
            if out:
                yield pd.DataFrame(out, columns=names, dtype=object)
                out = []
        if current is not None:
            for t in timers.due(None):
                out.extend(fn.on_timer(current, t, state, timers))
        if out:
            yield pd.DataFrame(out, columns=names, dtype=object)

    return arranged.mapInPandas(run, out_schema)


@dataclass
class MergeableAccumulator:
    """A user aggregate given as vectorised steps over pandas groups.

    * ``fold(values_by_group) -> DataFrame``: fold each group's values (a
      pandas ``SeriesGroupBy``) into accumulator columns ``acc_fields``;
    * ``merge(accs_by_group) -> DataFrame``: merge accumulators of the same
      group (a ``DataFrameGroupBy`` over ``acc_fields``);
    * ``result(accs) -> Series``: the final value from merged accumulators.

    Accumulator fields are numbers so partial results can travel between
    tasks.  Each step handles a whole Arrow batch at once.
    """
    fold: Callable[[Any], pd.DataFrame]
    merge: Callable[[Any], pd.DataFrame]
    result: Callable[[pd.DataFrame], pd.Series]
    acc_fields: list[str]


def aggregate_with(df: DataFrame, keys: list[str], value: str, acc: MergeableAccumulator,
                   result_type: T.DataType, out: str = "result") -> DataFrame:
    """Apply ``acc`` per group in two phases.

    Phase one folds every Arrow batch of every task into one partial
    accumulator per group present in the batch (``mapInPandas``, no
    shuffle).  Only partials are shuffled, hash-partitioned by group and
    sorted; phase two merges them batch by batch, carrying the last group of
    a batch into the next, so no group is ever gathered whole and a hot
    group costs one small partial per batch.
    """
    key_fields = [df.schema[k] for k in keys]
    partial_schema = T.StructType(key_fields + [T.StructField(f, T.DoubleType()) for f in acc.acc_fields])
    final_schema = T.StructType(key_fields + [T.StructField(out, result_type)])

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            folded = acc.fold(batch.groupby(keys, dropna=False, sort=False)[value]).reset_index()
            yield folded[keys + acc.acc_fields].astype({f: "float64" for f in acc.acc_fields})

    def finish(merged: pd.DataFrame) -> pd.DataFrame:
        res = merged[keys].copy()
        res[out] = acc.result(merged[acc.acc_fields]).to_numpy()
        return res

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = None
        for batch in batches:
            if batch.empty:
                continue
            if pending is not None:
                batch = pd.concat([pending, batch], ignore_index=True)
            merged = acc.merge(batch.groupby(keys, dropna=False, sort=False)[acc.acc_fields]).reset_index()
            last = batch.iloc[[-1]][keys]
            equal = merged[keys].astype(object).values == last.astype(object).values
            is_last = (equal | (merged[keys].isna().values & last.isna().values)).all(axis=1)
            pending = merged[is_last][keys + acc.acc_fields]
            done = merged[~is_last]
            if not done.empty:
                yield finish(done)
        if pending is not None and not pending.empty:
            yield finish(pending)

    partials = df.select(*keys, value).mapInPandas(partial, partial_schema)
    arranged = partials.repartition(*keys).sortWithinPartitions(*keys)
    return arranged.mapInPandas(merge, final_schema)
