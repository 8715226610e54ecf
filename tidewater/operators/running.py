"""Keyed running results in arrival order: totals, means, jumps, count windows
and changelogs.  All are prefix scans from ``operators.sequence`` and so stay
parallel when one key holds most rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.sequence import SplitOptions, running_aggregates, with_neighbors


def running_total(df: DataFrame, keys: list[str], order: list[str], value: str,
                  out: str = "total", opts: SplitOptions | None = None) -> DataFrame:
    """Every row with the bigint sum of non-null ``value`` of its key so far (0 if none)."""
    res = running_aggregates(df, keys, order, {out: ("sum", F.col(value).cast("long"))}, opts=opts)
    return res.withColumn(out, F.coalesce(F.col(out), F.lit(0)).cast("long"))


def running_mean(df: DataFrame, keys: list[str], order: list[str], value: str,
                 out: str = "mean", opts: SplitOptions | None = None) -> DataFrame:
    """Every row with the mean of non-null ``value`` of its key so far.

    The state is the pair (sum, count), so the mean is exact and null until a
    value has been seen.
    """
    res = running_aggregates(df, keys, order, {
        "_s": ("sum", F.col(value).cast("double")),
        "_n": ("count", F.col(value)),
    }, opts=opts)
    return (res.withColumn(out, F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")))
            .drop("_s", "_n"))


def jump_alerts(df: DataFrame, keys: list[str], order: list[str], value: str,
                threshold: float, opts: SplitOptions | None = None) -> DataFrame:
    """Rows whose ``value`` differs from the key's previous non-null value by
    more than ``threshold``; adds ``prev_<value>`` and ``diff``.  Rows with a
    null value are ignored; a key's first value never alerts."""
    present = df.where(F.col(value).isNotNull())
    nb = with_neighbors(present, keys, order, [value], [-1], opts=opts)
    prev = F.col(f"prev1_{value}")
    return (nb.withColumnRenamed(f"prev1_{value}", f"prev_{value}")
            .withColumn("diff", F.col(value) - F.col(f"prev_{value}"))
            .where(F.abs(F.col("diff")) > F.lit(threshold)))


def count_windows(df: DataFrame, keys: list[str], order: str, value: str,
                  size: int, slide: int | None = None,
                  opts: SplitOptions | None = None) -> DataFrame:
    """Count windows over each key's rows in ``order`` (a unique column).

    Tumbling (``slide`` None): one row per complete group of ``size`` rows.
    Sliding: one row on every ``slide``-th row, over the last ``size`` rows
    (fewer at the start).  Output: keys, ``last_<order>`` (of the window's
    last row), ``n`` and ``vc_sum``-style ``value_sum`` (nulls add 0).

    A window's sum is the running sum at its last row less the running sum
    ``size`` rows before.  Both scans share one partitioning, so the rows are
    shuffled once, and no window function ever holds a whole hot key.
    """
    scanned = running_aggregates(df.select(*keys, order, value), keys, [order], {
        "_number": ("count", F.lit(1)),
        "_sum": ("sum", F.coalesce(F.col(value).cast("long"), F.lit(0))),
    }, opts=opts, keep_chunks=True)
    ends = with_neighbors(scanned, keys, [order], ["_sum"], [-size], opts=opts).where(F.col("_number") % (slide or size) == 0)
    return ends.select(*keys, F.col(order).alias(f"last_{order}"), F.least("_number", F.lit(size)).cast("int").alias("n"),
                       (F.col("_sum") - F.coalesce(F.col(f"prev{size}__sum"), F.lit(0))).alias("value_sum"))


def sum_changes(df: DataFrame, keys: list[str], order: str, value: str,
                opts: SplitOptions | None = None) -> DataFrame:
    """The running per-key sum of ``value`` as change records.

    For each row in order: a key's first row inserts its sum; a row that
    changes the sum retracts the old result and adds the new one; a row that
    leaves it unchanged (null or 0) emits nothing.  Output columns: the
    ordering column, ``ord`` (1 or 2), ``is_add``, ``op`` ('+I', '-U', '+U'),
    the keys and ``value_sum``.
    """
    v = F.coalesce(F.col(value).cast("long"), F.lit(0))
    res = running_aggregates(df, keys, [order], {
        "_rn": ("count", F.lit(1)),
        "_new": ("sum", v),
    }, opts=opts)
    res = res.withColumn("_old", F.col("_new") - v)
    first = F.col("_rn") == 1
    changed = F.col("_new") != F.col("_old")
    records = F.when(first, F.array(F.struct(F.lit(1).alias("ord"), F.lit("+I").alias("op"),
                                             F.col("_new").alias("value_sum")))) \
        .when(changed, F.array(
            F.struct(F.lit(1).alias("ord"), F.lit("-U").alias("op"), F.col("_old").alias("value_sum")),
            F.struct(F.lit(2).alias("ord"), F.lit("+U").alias("op"), F.col("_new").alias("value_sum")))) \
        .otherwise(F.array().cast("array<struct<ord:int,op:string,value_sum:bigint>>"))
    out = res.select(order, *keys, F.explode(records).alias("r"))
    return out.select(order, F.col("r.ord").cast("int").alias("ord"), F.col("r.op").alias("op"),
                      F.col("r.op").startswith("+").alias("is_add"), *keys,
                      F.col("r.value_sum").cast("long").alias("value_sum"))


def running_distinct(df: DataFrame, keys: list[str], order: list[str], value: str,
                     out: str = "distinct_so_far", opts: SplitOptions | None = None) -> DataFrame:
    """Every row with the number of distinct ``value`` seen so far in its key.

    A row counts when it is the first of its value (a prefix count per key
    and value equal to 1); the flags are then summed per key.  Both steps
    are skew-safe prefix scans.
    """
    numbered = running_aggregates(df, keys + [value], order, {"_occ": ("count", F.lit(1))}, opts=opts)
    flagged = numbered.withColumn("_first", F.when(F.col("_occ") == 1, 1).otherwise(0))
    res = running_aggregates(flagged, keys, order, {out: ("sum", F.col("_first"))}, opts=opts)
    return res.withColumn(out, F.col(out).cast("long")).drop("_occ", "_first")
