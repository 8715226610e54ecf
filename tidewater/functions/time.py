"""Event-time helpers: epoch numbers to instants, windows, display zones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_seconds_to_ts(col: Column) -> Column:
    """The instant ``col`` seconds after the epoch."""
    return F.timestamp_seconds(col)


def epoch_millis_to_ts(col: Column) -> Column:
    """The instant ``col`` milliseconds after the epoch."""
    return F.timestamp_millis(col)


def local_time_text(ts: Column, offset: str = "+08:00",
                    fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Wall-clock text of instant ``ts`` at a fixed UTC offset.

    The session stays in UTC; only the rendered text is shifted.
    """
    return F.date_format(F.from_utc_timestamp(ts, f"GMT{offset}"), fmt)


def hour_window(ts: Column, duration: str = "1 hour", slide: str | None = None) -> Column:
    """Epoch-aligned half-open window struct (start, end) of instant ``ts``."""
    return F.window(ts, duration, slide) if slide else F.window(ts, duration)


def with_processing_time(df, name: str = "pt", clock: Column | None = None):
    """Add a processing-time column: the supplied clock column, or the query
    clock (one value per micro-batch on a stream)."""
    return df.withColumn(name, clock if clock is not None else F.current_timestamp())
