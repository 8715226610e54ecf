"""Watermarks, allowed lateness and late rows, decided per row.

A stream engine advances its watermark as rows arrive.  Replayed over a
finished log in arrival order, the watermark a row meets is the largest event
time among all earlier rows (any key) minus the allowed disorder.  For a row
whose tumbling window ends at ``end``:

* ``on_time``  – the first row, or ``end > wm``;
* ``late_ok``  – ``end <= wm < end + lateness``: the closed window accepts it
  and re-emits a corrected result;
* ``too_late`` – otherwise; it goes to the late-row side output.

The watermark is a global prefix maximum, computed in ranges of the arrival
column with a carried maximum, so no single task holds the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.sequence import SplitOptions, running_aggregates

ON_TIME, LATE_OK, TOO_LATE = "on_time", "late_ok", "too_late"


def classify_lateness(df: DataFrame, arrival: str, ts: str, size: int, delay: int,
                      lateness: int, opts: SplitOptions | None = None,
                      max_seen_before: int | None = None) -> DataFrame:
    """Add ``wm`` (epoch number, null for the first row), ``win_start``,
    ``win_end`` (epoch numbers of the row's tumbling window) and ``status``.

    ``ts`` and the durations share one unit (for example seconds).
    ``max_seen_before`` is the largest event time of rows that came before
    this frame (a stream's earlier micro-batches).
    """
    seen = running_aggregates(df, [], [arrival], {"_max_before": ("max", F.col(ts))},
                              inclusive=False, opts=opts)
    if max_seen_before is not None:
        seen = seen.withColumn("_max_before", F.greatest(F.col("_max_before"), F.lit(max_seen_before)))
    start = F.col(ts) - F.pmod(F.col(ts), F.lit(size))
    wm = F.col("_max_before") - F.lit(delay)
    status = (F.when(F.col("_max_before").isNull(), F.lit(ON_TIME))
              .when(F.col("win_end") > F.col("wm"), F.lit(ON_TIME))
              .when(F.col("wm") < F.col("win_end") + F.lit(lateness), F.lit(LATE_OK))
              .otherwise(F.lit(TOO_LATE)))
    return (seen.withColumn("wm", wm).withColumn("win_start", start)
            .withColumn("win_end", start + F.lit(size))
            .withColumn("status", status).drop("_max_before"))


def late_window_counts(classified: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and window: accepted rows ``n`` and corrected re-emissions
    ``n_updates`` (one per ``late_ok`` row).  ``too_late`` rows are left out."""
    accepted = classified.where(F.col("status") != TOO_LATE)
    return (accepted.groupBy(*keys, "win_start", "win_end")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("status") == LATE_OK, 1)).alias("n_updates")))
