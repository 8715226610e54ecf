"""Keyed time windows: tumbling, sliding and session windows.

Time windows are half-open ``[start, end)``, aligned to the epoch, and give
no row when empty.  They run as ordinary grouped aggregates, so partial
aggregation happens before the shuffle and a hot key is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.sequence import SplitOptions, running_aggregates, with_neighbors


def time_window_aggregate(df: DataFrame, keys: list[str], time: Column, size: str,
                          aggs: dict[str, Column], slide: str | None = None,
                          start_name: str = "window_start", end_name: str = "window_end") -> DataFrame:
    """Aggregate per key and tumbling (or sliding) window of instant ``time``.

    ``aggs`` maps output names to aggregate expressions.  Works on batch
    frames and, with a watermark on ``time``, on streams.
    """
    win = F.window(time, size, slide) if slide else F.window(time, size)
    return (df.groupBy(*keys, win.alias("_win"))
            .agg(*[agg.alias(name) for name, agg in aggs.items()])
            .select(*keys, F.col("_win.start").alias(start_name), F.col("_win.end").alias(end_name),
                    *aggs.keys()))


def numbered_sessions(df: DataFrame, keys: list[str], ts: str, gap: int, tiebreak: str, opts: SplitOptions | None = None) -> DataFrame:
    """Add ``_session``, the number of each row's session within its key; see ``session_aggregate``."""
    # Both scans share one cut of hot keys into ranges of ts.
    nb = with_neighbors(df, keys, [ts, tiebreak], [ts], [-1], opts=opts, keep_chunks=True)
    starts = nb.withColumn("_start", F.when(F.col(f"prev1_{ts}").isNull() |
                                            (F.col(ts) - F.col(f"prev1_{ts}") > gap), 1).otherwise(0))
    return running_aggregates(starts, keys, [ts, tiebreak], {"_session": ("sum", F.col("_start"))}, opts=opts)


def session_aggregate(df: DataFrame, keys: list[str], ts: str, gap: int, tiebreak: str,
                      aggs: list[Column], opts: SplitOptions | None = None) -> DataFrame:
    """Aggregate per key and session of epoch-number column ``ts``.

    A session starts where ``ts`` exceeds the key's previous ``ts`` by more
    than ``gap``; rows exactly ``gap`` apart share a session.  Each output row
    has ``session_first`` and ``session_last`` (the extreme ``ts`` values)
    and the aggregates of ``aggs`` (output name to expression).  Sessions are numbered with a prefix sum of
    start flags, so a long-lived hot key is split like any other scan.
    """
    return (numbered_sessions(df, keys, ts, gap, tiebreak, opts).groupBy(*keys, "_session")
            .agg(F.min(ts).alias("session_first"), F.max(ts).alias("session_last"),
                 *[agg.alias(name) for name, agg in aggs.items()])
            .drop("_session"))


def session_aggregate_stream(stream: DataFrame, keys: list[str], time: Column, gap: str,
                             aggs: dict[str, Column]) -> DataFrame:
    """Session windows on a stream with a watermark on ``time``.

    Spark's session windows give each row ``[t, t + gap)`` and merge
    overlapping or touching spans, so rows exactly ``gap`` apart share a
    session, as in ``session_aggregate``.  Emitted in append mode once the
    watermark passes a session's end.
    """
    win = F.session_window(time, gap)
    return (stream.groupBy(*keys, win.alias("_session"))
            .agg(*[agg.alias(name) for name, agg in aggs.items()])
            .select(*keys, F.col("_session.start").alias("session_start"),
                    F.col("_session.end").alias("session_end"), *aggs.keys()))
