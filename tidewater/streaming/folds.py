"""Ordered user folds on streams: accumulators live in the state store."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidewater.operators.folds import OrderedFold
from tidewater.streaming.runner import process_with_state, with_ties
from tidewater.streaming.sequences import state_tuples, wake_at


def _field_types(fold: OrderedFold) -> list[T.StructField]:
    return [T.StructField(name, T.LongType() if kind == "bigint" else T.DoubleType()) for name, kind in fold.fields.items()]


class FoldProcessor(StatefulProcessor):
    """Folds the rows of a key in order, batch after batch."""

    def __init__(self, order: list[str], fold: OrderedFold, columns: list[str]):
        self.order, self.fold, self.columns = order, fold, columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("accumulator", ", ".join(f"{name} {kind}" for name, kind in self.fold.fields.items()))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values(self.order, kind="stable").reset_index(drop=True)
        values = self.fold.scan(self.fold.lifted(pdf[self.fold.reads]), np.zeros(1, dtype=np.int64))
        if self.state.exists():
            self.fold.after(self.state.get(), values, len(pdf))
        self.state.update(tuple(values[name][-1].item() for name in self.fold.fields))
        yield pdf[self.columns].assign(**values)

    def close(self) -> None:
        pass


def running_fold_stream(stream: DataFrame, keys: list[str], order: list[str], fold: OrderedFold) -> DataFrame:
    """Stream form of ``operators.folds.running_fold``; each key's rows must arrive in order from batch to batch."""
    columns = list(dict.fromkeys([*keys, *stream.columns]))
    schema = T.StructType([stream.schema[c] for c in columns] + _field_types(fold))
    return process_with_state(stream, keys, FoldProcessor(order, fold, columns), schema)


class SessionFoldProcessor(StatefulProcessor):
    """Folds each session's rows in event-time order, and gives a session once no row can join it.

    Rows wait in a buffer until the watermark passes them, so a late row may
    still join two sessions.  Of the open session only its last event time and
    its accumulator are kept.
    """

    def __init__(self, fields: list[str], row_schema: str, fold: OrderedFold, gap: int, out_names: list[str]):
        self.fields, self.row_schema, self.fold, self.gap, self.out_names = fields, row_schema, fold, gap, out_names

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getListState("buffer", self.row_schema)
        self.open = handle.getValueState("open", ", ".join(["last bigint", *(f"{name} {kind}" for name, kind in self.fold.fields.items())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        tuples = state_tuples(pd.concat(list(rows), ignore_index=True), self.fields, self.row_schema)
        self.buffer.appendList(tuples)
        wake_at(self.handle, min(row[0] for row in tuples))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs()
        buffered = list(self.buffer.get()) if self.buffer.exists() else []
        ready, waiting = sorted(row for row in buffered if row[0] <= watermark), [row for row in buffered if row[0] > watermark]
        last, *carried = self.open.get() if self.open.exists() else (None,)
        done = []
        if ready:
            times = np.array([row[0] for row in ready], dtype=np.int64)
            starts = np.concatenate([[0], np.flatnonzero(np.diff(times) > self.gap) + 1])
            ends = np.append(starts[1:], len(ready))
            values = self.fold.scan(self.fold.lifted(pd.DataFrame(ready, columns=self.fields)[self.fold.reads]), starts)
            if carried and times[0] - last <= self.gap:
                self.fold.after(tuple(carried), values, ends[0])
            elif carried:
                done.append(carried)
            folded = [[values[name][end - 1].item() for name in self.fold.fields] for end in ends]
            done += folded[:-1]
            last, carried = int(times[-1]), folded[-1]
            if waiting:
                self.buffer.put(waiting)
            else:
                self.buffer.clear()
        if carried and last + self.gap <= watermark:
            done.append(carried)
            carried = None
        if carried:
            self.open.update((last, *carried))
        else:
            self.open.clear()
        # The timer that fires now is still listed, so the next one is set without looking.
        following = [row[0] for row in waiting] + ([last + self.gap] if carried else [])
        if following:
            self.handle.registerTimer(min(following))
        if done:
            yield pd.DataFrame([(*key, *values) for values in done], columns=self.out_names)

    def close(self) -> None:
        pass


def session_fold_stream(stream: DataFrame, keys: list[str], ts: str, gap: int, tiebreak: str, fold: OrderedFold, delay: str) -> DataFrame:
    """``keys`` and the accumulator of each finished session, folded in the order of ``ts`` (epoch milliseconds) and ``tiebreak``.

    Rows of a key up to ``gap`` apart share a session.  ``delay`` is the disorder that the input may have.
    """
    fields = list(dict.fromkeys([ts, tiebreak, *fold.reads]))
    row_schema = ", ".join(f"{name} {stream.schema[name].dataType.simpleString()}" for name in fields)
    schema = T.StructType([stream.schema[k] for k in keys] + _field_types(fold))
    timed = stream.select(*dict.fromkeys([*keys, *fields])).withColumn("event_rt", F.timestamp_millis(ts)).withWatermark("event_rt", with_ties(delay))
    return process_with_state(timed, keys, SessionFoldProcessor(fields, row_schema, fold, gap, schema.fieldNames()), schema, "EventTime")


class FirstSightProcessor(StatefulProcessor):
    """Marks the first row of a key, and the first with each value."""

    def __init__(self, order: list[str], value: str, columns: list[str]):
        self.order, self.value, self.columns = order, value, columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getMapState("seen", "value string", "yes boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values(self.order, kind="stable").reset_index(drop=True)
        first = np.zeros(len(pdf), dtype=bool)
        first[0] = not self.seen.exists()
        values = pdf[self.value].astype(str)
        new = ~values.duplicated().to_numpy()
        for at in np.flatnonzero(new):
            new[at] = not self.seen.containsKey((values[at],))
            if new[at]:
                self.seen.updateValue((values[at],), (True,))
        yield pdf[self.columns].assign(first=first, first_of_value=new)

    def close(self) -> None:
        pass


def first_sight_stream(stream: DataFrame, keys: list[str], order: list[str], value: str) -> DataFrame:
    """Rows with ``first`` (no row of the key came before) and ``first_of_value`` (none with this value did)."""
    schema = T.StructType([*stream.schema, T.StructField("first", T.BooleanType()), T.StructField("first_of_value", T.BooleanType())])
    return process_with_state(stream, keys, FirstSightProcessor(order, value, stream.columns), schema)
