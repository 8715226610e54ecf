"""Keyed user functions on streams, with state and event-time timers.

The same ``KeyedFunction`` that ``operators.usercode.keyed_process`` runs on
a finished log runs here on a stream.  Rows are buffered until the
watermark passes them and handed to ``on_row`` in ``(time, seq)`` order;
a user timer fires before the first row at or after its time, or when the
watermark passes it.  The user's state dict (JSON-serialisable values),
pending timers and buffered rows live in the state store, so the function
resumes exactly after a restart.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidewater.operators.usercode import KeyedFunction, Timers
from tidewater.streaming.runner import process_with_state, with_ties
from tidewater.streaming.sequences import state_tuples


class KeyedFunctionProcessor(StatefulProcessor):
    """Runs a ``KeyedFunction`` in event-time order with stored state and timers."""
    def __init__(self, fn: KeyedFunction, fields: list[str], row_schema: str, time_col: str, seq_col: str,
                 out_names: list[str]):
        self.fn, self.fields, self.row_schema = fn, fields, row_schema
        self.time_i, self.seq_i = fields.index(time_col), fields.index(seq_col)
        self.out_names = out_names

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getListState("buffer", self.row_schema)
        self.user = handle.getValueState("user", "state string, timers string")

    def handleInputRows(self, key, rows, timerValues):
        pdf = pd.concat(list(rows), ignore_index=True)
        tuples = state_tuples(pdf, self.fields, self.row_schema)
        self.buffer.appendList(tuples)
        for t in {int(r[self.time_i]) for r in tuples}:
            self.handle.registerTimer(t * 1000)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        wm_s = timerValues.getCurrentWatermarkInMs() / 1000.0
        buffered = list(self.buffer.get()) if self.buffer.exists() else []
        ready = sorted((r for r in buffered if r[self.time_i] <= wm_s), key=lambda r: (r[self.time_i], r[self.seq_i]))
        waiting = [r for r in buffered if r[self.time_i] > wm_s]
        if self.user.exists():
            saved_state, saved_timers = self.user.get()
            state, timers = json.loads(saved_state), Timers()
            timers.pending = set(json.loads(saved_timers))
        else:
            state, timers = {}, Timers()
        before = set(timers.pending)
        out = []
        for r in ready:
            row = dict(zip(self.fields, r))
            for t in timers.due(row[self.fields[self.time_i]]):
                out.extend(self.fn.on_timer(key, t, state, timers))
            out.extend(self.fn.on_row(key, row, state, timers))
        for t in timers.due(wm_s):
            out.extend(self.fn.on_timer(key, t, state, timers))
        for t in timers.pending - before:
            self.handle.registerTimer(int(t * 1000))
        if ready:
            if waiting:
                self.buffer.put(waiting)
            else:
                self.buffer.clear()
        self.user.update((json.dumps(state), json.dumps(sorted(timers.pending))))
        if out:
            yield pd.DataFrame(out, columns=self.out_names, dtype=object)

    def close(self) -> None:
        pass


def keyed_process_stream(stream: DataFrame, keys: list[str], fields: list[str], fn: KeyedFunction,
                         schema: T.StructType, time_col: str, seq_col: str, delay: str) -> DataFrame:
    """Stream form of ``keyed_process``; ``time_col`` is epoch seconds."""
    row_schema = ", ".join(f"{f} {stream.schema[f].dataType.simpleString()}" for f in fields)
    prepared = (stream.select(*keys, *[f for f in fields if f not in keys])
                .withColumn("event_rt", F.timestamp_seconds(time_col)).withWatermark("event_rt", with_ties(delay)))
    proc = KeyedFunctionProcessor(fn, fields, row_schema, time_col, seq_col, schema.fieldNames())
    return process_with_state(prepared, keys, proc, schema, "EventTime")
