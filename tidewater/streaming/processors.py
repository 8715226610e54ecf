"""Stateful stream processors (``transformWithStateInPandas``).

Each processor keeps, per key, the little state a running result needs, so a
stream gives the same rows as the batch form whatever the micro-batch
boundaries, and resumes from its checkpoint after a stop.  Rows of a key
within one micro-batch are sorted by the ordering columns first; the source
must deliver each key's rows in increasing order across micro-batches (an
arrival sequence does).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidewater.streaming.runner import process_with_state
from tidewater.streaming.sequences import state_tuples

RUN_FIELDS = [
    T.StructField("run_total", T.LongType()),   # sum of non-null values so far
    T.StructField("run_values", T.LongType()),  # number of non-null values so far
    T.StructField("run_rows", T.LongType()),    # number of rows so far
]


def _key_rows(rows: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    pdf = pd.concat(list(rows), ignore_index=True)
    return pdf.sort_values(order, kind="stable").reset_index(drop=True)


class RunningScanProcessor(StatefulProcessor):
    """Running total, value count and row count of one integer column."""

    def __init__(self, order: list[str], value: str | None, columns: list[str]):
        self.order, self.value, self.columns = order, value, columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("scan", "total bigint, n_values bigint, n_rows bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _key_rows(rows, self.order)
        total, n_values, n_rows = self.state.get() if self.state.exists() else (0, 0, 0)
        if self.value is None:
            values = pd.Series(np.ones(len(pdf), dtype="int64"))
        else:
            values = pdf[self.value]
        out = pdf[self.columns].copy()
        out["run_total"] = total + values.fillna(0).astype("int64").cumsum().to_numpy()
        out["run_values"] = n_values + values.notna().astype("int64").cumsum().to_numpy()
        out["run_rows"] = n_rows + np.arange(1, len(pdf) + 1, dtype="int64")
        last = out.iloc[-1]
        self.state.update((int(last["run_total"]), int(last["run_values"]), int(last["run_rows"])))
        yield out

    def close(self) -> None:
        pass


class PreviousRowProcessor(StatefulProcessor):
    """Adds ``prev_<field>`` from the key's previous row (across batches)."""

    def __init__(self, order: list[str], fields: list[str], field_schema: str, columns: list[str]):
        self.order, self.fields, self.field_schema, self.columns = order, fields, field_schema, columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("previous", self.field_schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _key_rows(rows, self.order)
        prev = self.state.get() if self.state.exists() else tuple(None for _ in self.fields)
        out = pdf[self.columns].copy()
        for i, f in enumerate(self.fields):
            shifted = pdf[f].astype(object).shift(1)
            shifted.iloc[0] = prev[i]
            out[f"prev_{f}"] = shifted.to_numpy()
        self.state.update(state_tuples(pdf.iloc[[-1]], self.fields, self.field_schema)[0])
        yield out

    def close(self) -> None:
        pass


def _schema(df: DataFrame, columns: list[str], extra: list[T.StructField]) -> T.StructType:
    return T.StructType([df.schema[c] for c in columns] + extra)


def running_scan(stream: DataFrame, keys: list[str], order: list[str], value: str | None) -> DataFrame:
    """Every row with ``run_total``, ``run_values`` and ``run_rows`` of its key."""
    columns = list(dict.fromkeys(keys + order + [c for c in stream.columns if c not in keys + order]))
    schema = _schema(stream, columns, RUN_FIELDS)
    return process_with_state(stream, keys, RunningScanProcessor(order, value, columns), schema)


def previous_row(stream: DataFrame, keys: list[str], order: list[str], fields: list[str]) -> DataFrame:
    """Every row with ``prev_<field>`` of the key's previous row (null for the first)."""
    columns = list(dict.fromkeys(keys + order + [c for c in stream.columns if c not in keys + order]))
    field_schema = ", ".join(f"{f} {stream.schema[f].dataType.simpleString()}" for f in fields)
    extra = [T.StructField(f"prev_{f}", stream.schema[f].dataType) for f in fields]
    return process_with_state(
        stream, keys, PreviousRowProcessor(order, fields, field_schema, columns), _schema(stream, columns, extra))


class CountWindowProcessor(StatefulProcessor):
    """Count windows per key across micro-batches.

    State: the key's row count and its last ``size - 1`` values.  Tumbling
    (``slide`` None) emits on every ``size``-th row; sliding emits on every
    ``slide``-th row over the last ``size`` rows.
    """

    def __init__(self, order: list[str], value: str, last_col: str, size: int, slide: int | None,
                 out_names: list[str]):
        self.order, self.value, self.last_col, self.size, self.slide = order, value, last_col, size, slide
        self.out_names = out_names

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("window", "n_rows bigint, recent array<bigint>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _key_rows(rows, self.order)
        n_before, recent = self.state.get() if self.state.exists() else (0, [])
        recent = list(recent or [])
        values = pdf[self.value].fillna(0).astype("int64").to_numpy()
        # Values of the carried rows followed by this batch, and their prefix sums.
        allv = np.concatenate([np.asarray(recent, dtype="int64"), values])
        sums = np.concatenate([[0], np.cumsum(allv)])
        offset = len(recent)
        numbers = n_before + np.arange(1, len(values) + 1)          # row numbers of this batch
        step = self.slide or self.size
        emit = numbers % step == 0
        if self.slide is None:
            emit &= numbers >= self.size
        idx = np.nonzero(emit)[0]
        ends = offset + idx + 1                                       # positions in allv, exclusive
        counts = np.minimum(numbers[idx], self.size)
        totals = sums[ends] - sums[ends - counts]
        n_after = int(n_before + len(values))
        keep = allv[-(self.size - 1):].tolist() if self.size > 1 else []
        self.state.update((n_after, keep))
        if len(idx):
            last = pdf[self.last_col].to_numpy()[idx]
            out = pd.DataFrame({name: [k] * len(idx) for name, k in zip(self.out_names, key)})
            out[self.out_names[len(key)]] = last
            out["n"] = counts.astype("int32")
            out["value_sum"] = totals.astype("int64")
            yield out

    def close(self) -> None:
        pass


def count_windows_stream(stream: DataFrame, keys: list[str], order: str, value: str, size: int,
                         slide: int | None = None) -> DataFrame:
    """Stream form of ``operators.running.count_windows``; output columns are
    the keys, ``last_<order>``, ``n`` and ``value_sum``."""
    schema = T.StructType([stream.schema[k] for k in keys] + [
        T.StructField(f"last_{order}", stream.schema[order].dataType), T.StructField("n", T.IntegerType()),
        T.StructField("value_sum", T.LongType())])
    proc = CountWindowProcessor([order], value, order, size, slide, schema.fieldNames())
    return process_with_state(stream.select(*keys, order, value), keys, proc, schema)
