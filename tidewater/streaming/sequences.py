"""Event-sequence matching on streams, in event-time order.

Rows arrive out of event-time order.  The processor buffers each key's rows
until the watermark passes their event time, then releases them sorted by
``(ts, seq)`` and matches them together with the few rows kept from the
previous release (the context).  Buffered rows, context and pending timers
live in the state store, so a restarted query resumes exactly.

Column names handed to the processor must not start with an underscore
(the Arrow hand-off renames those).  The watermark delay must cover the
input's disorder: rows older than the
watermark are dropped by Spark before they reach the processor.  A finite
replay ends with a far-future row (any key) so that the last rows are
released.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidewater.streaming.runner import process_with_state, with_ties

Matcher = Callable[[tuple, list, list, int, Callable[[int], None]], tuple[list, list]]

_INTEGRAL = ("tinyint", "smallint", "int", "bigint")


def state_tuples(pdf: pd.DataFrame, fields: list[str], row_schema: str) -> list[tuple]:
    """Rows of ``pdf`` as plain Python tuples matching ``row_schema``.

    Nullable integer columns reach pandas as floats; they are turned back
    into ints so the state store keeps them.
    """
    kinds = [part.strip().split(" ", 1)[1].strip() for part in row_schema.split(",")]
    out = []
    for rec in pdf[fields].itertuples(index=False, name=None):
        row = []
        for v, kind in zip(rec, kinds):
            if v is None or (not isinstance(v, str) and pd.isna(v)):
                row.append(None)
            elif kind in _INTEGRAL:
                row.append(int(v))
            else:
                row.append(v.item() if hasattr(v, "item") else v)
        out.append(tuple(row))
    return out


def wake_at(handle: StatefulProcessorHandle, millis: int) -> None:
    """Have the key's timer fire once event time reaches ``millis``, unless an earlier one is set."""
    if min(list(handle.listTimers()), default=millis + 1) > millis:
        handle.registerTimer(millis)


class EventTimeSequenceProcessor(StatefulProcessor):
    """Buffer, release by watermark, match with carried context.

    Rows are tuples of ``fields`` (``ts`` in epoch seconds, then ``seq``,
    ``done`` last).  ``matcher(key, context, released, watermark_ms,
    register_timer)`` returns ``(output tuples, new context)``.
    """

    def __init__(self, fields: list[str], row_schema: str, matcher: Matcher, out_columns: list[str]):
        self.fields, self.row_schema, self.matcher, self.out_columns = fields, row_schema, matcher, out_columns
        self.ts_i, self.seq_i = fields.index("ts"), fields.index("seq")

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getListState("buffer", self.row_schema)
        self.context = handle.getListState("context", self.row_schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True)
        pdf["done"] = False
        tuples = state_tuples(pdf, self.fields, self.row_schema)
        self.buffer.appendList(tuples)
        wake_at(self.handle, min(r[self.ts_i] for r in tuples) * 1000)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        wm = timerValues.getCurrentWatermarkInMs()
        buffered = list(self.buffer.get()) if self.buffer.exists() else []
        ready = sorted((r for r in buffered if r[self.ts_i] * 1000 <= wm),
                       key=lambda r: (r[self.ts_i], r[self.seq_i]))
        waiting = [r for r in buffered if r[self.ts_i] * 1000 > wm]
        context = list(self.context.get()) if self.context.exists() else []
        out, new_context = self.matcher(key, context, ready, wm, self.handle.registerTimer)
        if ready:
            if waiting:
                self.buffer.put(waiting)
            else:
                self.buffer.clear()
        if waiting:
            # The timer that fires now is still listed, so this one is set without looking.
            self.handle.registerTimer(min(r[self.ts_i] for r in waiting) * 1000)
        if new_context:
            self.context.put(new_context)
        else:
            self.context.clear()
        if out:
            yield pd.DataFrame(out, columns=self.out_columns, dtype=object)

    def close(self) -> None:
        pass


def strict_matcher(n_stages: int, flag_idx: list[int], out_idx: list[int], ts_i: int,
                   within: float | None) -> Matcher:
    """``n_stages`` directly consecutive rows, row ``i`` meeting flag ``i``."""
    import numpy as np

    def match(key, context, released, wm, register):
        rows = context + released
        count = len(rows) - n_stages + 1
        out = []
        if count > 0:
            ok = np.ones(count, dtype=bool)
            for j in range(n_stages):
                ok &= np.fromiter((bool(r[flag_idx[j]]) for r in rows[j:j + count]), dtype=bool, count=count)
            if within is not None:
                ts = np.fromiter((r[ts_i] for r in rows), dtype="float64", count=len(rows))
                ok &= (ts[n_stages - 1:] - ts[:count]) < within
            for i in np.nonzero(ok)[0]:
                out.append((*key, *[rows[i + j][k] for j in range(n_stages) for k in out_idx]))
        return out, rows[-(n_stages - 1):] if n_stages > 1 else []
    return match


def next_event_matcher(bound: int, type_i: int, ts_i: int, seq_i: int, tx_i: int, done_i: int,
                       start: str = "create", end: str = "pay") -> Matcher:
    """Status of every start row from the key's next row, or a timeout timer."""
    def match(key, context, released, wm, register):
        rows = [list(r) for r in context + released]
        out = []
        for i, r in enumerate(rows):
            if r[type_i] != start or r[done_i]:
                continue
            if i + 1 < len(rows):
                nxt = rows[i + 1]
                if nxt[ts_i] - r[ts_i] >= bound:
                    status = "timeout"
                else:
                    status = "paid" if nxt[type_i] == end else "broken"
                paid = status == "paid"
                out.append((*key, r[seq_i], r[ts_i], status, nxt[seq_i] if paid else None,
                            nxt[ts_i] if paid else None, nxt[tx_i] if paid else None))
                r[done_i] = True
            elif (r[ts_i] + bound) * 1000 <= wm:
                out.append((*key, r[seq_i], r[ts_i], "timeout", None, None, None))
                r[done_i] = True
            else:
                register((r[ts_i] + bound) * 1000)
        return out, [tuple(rows[-1])] if rows else []
    return match


def _prepare(stream: DataFrame, delay: str) -> DataFrame:
    return stream.withColumn("event_rt", F.timestamp_seconds("ts")).withWatermark("event_rt", with_ties(delay))


def pattern_schema(rows: T.StructType, keys: list[str], stages: int, out_fields: list[str]) -> T.StructType:
    """The keys, then ``out_fields`` of each stage in turn, named ``<field><stage number>``."""
    return T.StructType([rows[k] for k in keys] + [T.StructField(f"{f}{j + 1}", rows[f].dataType) for j in range(stages) for f in out_fields])


def strict_pattern_stream(stream: DataFrame, keys: list[str], flags: list, out_fields: list[str],
                          delay: str, within: float | None = None) -> DataFrame:
    """Stream form of a strict pattern: stage ``i`` flag is ``flags[i]``.

    Output: see ``pattern_schema``.
    """
    flag_names = [f"stage{i}_ok" for i in range(len(flags))]
    base_fields = list(dict.fromkeys(["ts", "seq"] + out_fields))
    prepared = _prepare(stream.select(*keys, *base_fields, *[F.coalesce(f, F.lit(False)).alias(n)
                                                            for f, n in zip(flags, flag_names)]), delay)
    fields = base_fields + flag_names + ["done"]
    row_schema = ", ".join([f"{f} {stream.schema[f].dataType.simpleString()}" for f in base_fields]
                           + [f"{n} boolean" for n in flag_names] + ["done boolean"])
    out_schema = pattern_schema(stream.schema, keys, len(flags), out_fields)
    matcher = strict_matcher(len(flags), [fields.index(n) for n in flag_names],
                             [fields.index(f) for f in out_fields], fields.index("ts"), within)
    proc = EventTimeSequenceProcessor(fields, row_schema, matcher, out_schema.fieldNames())
    return process_with_state(prepared, keys, proc, out_schema, "EventTime")


ORDER_STATUS_SCHEMA = ("order_id bigint, create_seq bigint, create_ts bigint, status string, "
                       "pay_seq bigint, pay_ts bigint, tx_id string")


def order_status_stream(events: DataFrame, bound: int = 900, delay: str = "15 seconds") -> DataFrame:
    """Stream form of order payment status; a creation with no next event
    times out when the watermark passes its deadline (an event-time timer)."""
    fields = ["ts", "seq", "event_type", "tx_id", "done"]
    prepared = _prepare(events.select("order_id", "ts", "seq", "event_type", "tx_id"), delay)
    row_schema = "ts bigint, seq bigint, event_type string, tx_id string, done boolean"
    matcher = next_event_matcher(bound, 2, 0, 1, 3, 4)
    out_cols = ["order_id", "create_seq", "create_ts", "status", "pay_seq", "pay_ts", "tx_id"]
    proc = EventTimeSequenceProcessor(fields, row_schema, matcher, out_cols)
    return process_with_state(prepared, ["order_id"], proc, ORDER_STATUS_SCHEMA, "EventTime")


def run_order_status_stream(events: DataFrame, matches_dir: str, timeouts_dir: str, checkpoint: str,
                            bound: int = 900, delay: str = "15 seconds") -> None:
    """Run ``order_status_stream`` over the available input, writing paid
    matches and timed-out creations to separate outputs (the timeout side
    output).  Each micro-batch is written under its id, so a replay
    overwrites it."""
    from tidewater.streaming.runner import run_available_batches

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        (batch.where(F.col("status") == "paid")
         .select("order_id", "create_seq", "pay_seq", "create_ts", "pay_ts", "tx_id")
         .write.mode("overwrite").parquet(f"{matches_dir}/batch={epoch_id}"))
        (batch.where(F.col("status") == "timeout").select("order_id", "create_seq", "create_ts")
         .write.mode("overwrite").parquet(f"{timeouts_dir}/batch={epoch_id}"))
        batch.unpersist()

    run_available_batches(order_status_stream(events, bound, delay), handle, checkpoint)


def relaxed_pattern_stream(stream: DataFrame, keys: list[str], condition, times: int, out_fields: list[str],
                           delay: str, within: float | None = None) -> DataFrame:
    """Stream form of ``operators.patterns.repeated_relaxed``: rows failing
    the condition can never take part, so they are dropped before the
    buffer and the rest must be consecutive."""
    kept = stream.where(F.coalesce(condition, F.lit(False)))
    return strict_pattern_stream(kept, keys, [F.lit(True)] * times, out_fields, delay, within)
