"""Ordered scans over keyed rows that stay parallel when one key is hot.

Running aggregates, row numbers and previous/next-row lookups are window
functions over ``PARTITION BY key ORDER BY ...``.  Spark runs each window
partition in one task, so a key holding a third of all rows would put a third
of the data through one task.  The helpers here split such keys:

1. A sample of the key column finds the hot keys: those with more rows than a
   shuffle partition should hold.  There are no more of them than partitions.
2. The rows of a hot key are cut into contiguous ranges of the first ordering
   column (``_chunk``), using quantiles of that key's sampled values.  Other
   keys keep a single chunk.
3. Windows run per ``(key, _chunk)``, which is balanced.
4. What crosses a chunk border is small and handled exactly:
   * prefix aggregates get one *carry row* per hot chunk holding the total of
     all earlier chunks (a few rows per shuffle partition at most);
   * ``lead``/``lag`` recompute only the first and last few rows of each hot
     chunk, over the table of those border rows per key.

The result never depends on the sample: a missed hot key is merely not split,
and a wrongly flagged key is split into chunks that are stitched back exactly.
The sample is taken when the frame is built (one small job, like
``approxQuantile``), so building the frame already reads the key column.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import shuffle_partitions

CHUNK = "_chunk"
HOT = "_hot"
# No smaller share makes a key hot, so that the table of hot keys stays small enough for every task.
LEAST_HOT_SHARE = 1 / 100_000


@dataclass
class SplitOptions:
    """How hot keys are found and split.

    ``hot_keys`` forces the given keys (tuples of key values) to be split,
    skipping the sample; ``sample_fraction`` sizes the sample otherwise.
    """
    sample_fraction: float = 0.01
    hot_share: float | None = None      # keys with a larger share of the rows are split; None: twice a partition's fair share
    pieces_per_partition: int = 4
    hot_keys: list[tuple] | None = None
    seed: int = 7
    # A fixed chunk expression, non-decreasing in the ordering, used for every
    # row instead of sampling (for example the day of an epoch-seconds column).
    chunk_by: Column | None = None


def order_number(df: DataFrame, col: str) -> Column:
    """The ordering column as a number, so it can be cut into ranges."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(col).cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(col))
    return F.col(col)


def _hot_table(df: DataFrame, keys: list[str], order_col: str, opts: SplitOptions) -> DataFrame | None:
    """Small table ``keys, _lo, _width, _pieces`` of the keys to split, or None."""
    spark = df.sparkSession
    parts = shuffle_partitions(spark)
    num = order_number(df, order_col).alias("_o")
    # The sample is read by up to three small jobs; keep it (spilling to disk
    # if needed, recomputed from its lineage if an executor is lost).
    sample = df.select(*keys, num).sample(False, opts.sample_fraction, opts.seed) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _hot_rows(spark, df, keys, sample, parts, opts)
    finally:
        sample.unpersist()


def _hot_rows(spark, df, keys, sample, parts, opts) -> DataFrame | None:
    """Pick the hot keys from the sample and size their ranges."""
    if opts.hot_keys is not None:
        if not opts.hot_keys:
            return None
        key_schema = T.StructType([df.schema[k] for k in keys])
        forced = spark.createDataFrame([tuple(k) for k in opts.hot_keys], key_schema)
        sampled = sample.join(F.broadcast(forced), keys, "left_semi")
        stats = sampled.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_n"),
            F.percentile_approx("_o", [0.001, 0.999], 1000).alias("_q"))
        rows = stats.collect()
        total = max(1, sum(r["_n"] for r in rows))
        shares = {tuple(r[k] for k in keys): (r["_n"] / total, r["_q"]) for r in rows}
        hot = []
        for key in opts.hot_keys:
            key = tuple(key)
            if key in shares:
                hot.append((key, max(shares[key][0], 0.5), shares[key][1]))
    else:
        total = sample.count()
        if total == 0:
            return None
        not_null = F.col(keys[0]).isNotNull()
        for k in keys[1:]:
            not_null = not_null & F.col(k).isNotNull()
        counts = sample.where(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        threshold = max(2, math.ceil((opts.hot_share or max(2 / parts, LEAST_HOT_SHARE)) * total))
        top = counts.where(F.col("_n") >= threshold).collect()
        if not top:
            return None
        key_schema = T.StructType([df.schema[k] for k in keys])
        top_df = spark.createDataFrame([tuple(r[k] for k in keys) for r in top], key_schema)
        qs = (sample.join(F.broadcast(top_df), keys, "left_semi")
              .groupBy(*keys).agg(F.percentile_approx("_o", [0.001, 0.999], 1000).alias("_q"))
              .collect())
        qmap = {tuple(r[k] for k in keys): r["_q"] for r in qs}
        hot = [(tuple(r[k] for k in keys), r["_n"] / total, qmap.get(tuple(r[k] for k in keys)))
               for r in top]

    out = []
    for key, key_share, q in hot:
        if not q or q[0] is None:
            continue
        pieces = max(2, math.ceil(key_share * parts * opts.pieces_per_partition))
        lo, hi = float(q[0]), float(q[1])
        width = max((hi - lo) / pieces, 1e-9)
        out.append((*key, lo, width, pieces))
    if not out:
        return None
    schema = T.StructType([df.schema[k] for k in keys] + [
        T.StructField("_lo", T.DoubleType()), T.StructField("_width", T.DoubleType()),
        T.StructField("_pieces", T.IntegerType())])
    # Each key holds a least share of the sample, so there are at most 1 / LEAST_HOT_SHARE: safe to broadcast.
    return spark.createDataFrame(out, schema)


def with_chunks(df: DataFrame, keys: list[str], order_col: str,
                opts: SplitOptions | None = None) -> DataFrame:
    """Add ``_chunk`` (int) and ``_hot`` (bool) columns as described above.

    A frame that already has them (from an earlier scan over the same keys
    and first ordering column, kept with ``keep_chunks``) is returned as it
    is, so chained scans share one sample and one partitioning.
    """
    if CHUNK in df.columns and HOT in df.columns:
        return df
    opts = opts or SplitOptions()
    num = order_number(df, order_col)
    if opts.chunk_by is not None:
        return df.withColumn(CHUNK, opts.chunk_by.cast("long")).withColumn(HOT, F.lit(True))
    if not keys:
        parts = shuffle_partitions(df.sparkSession)
        pieces = parts * opts.pieces_per_partition
        fraction = max(opts.sample_fraction, 0.05)
        q = (df.select(num.alias("_o")).sample(False, fraction, opts.seed)
             .agg(F.percentile_approx("_o", [0.001, 0.999], 10000)).first()[0])
        if not q or q[0] is None:
            # One chunk: no carries needed.
            return df.withColumn(CHUNK, F.lit(0)).withColumn(HOT, F.lit(False))
        lo, hi = float(q[0]), float(q[1])
        width = max((hi - lo) / pieces, 1e-9)
        chunk = F.least(F.greatest(F.floor((num - F.lit(lo)) / F.lit(width)), F.lit(-1)), F.lit(pieces))
        return df.withColumn(CHUNK, chunk.cast("int")).withColumn(HOT, F.lit(True))

    hot = _hot_table(df, keys, order_col, opts)
    if hot is None:
        return df.withColumn(CHUNK, F.lit(0)).withColumn(HOT, F.lit(False))
    joined = df.join(F.broadcast(hot), keys, "left")
    raw = F.floor((num - F.col("_lo")) / F.col("_width"))
    # Values outside the sampled range go to the first or last chunk, so a key
    # never has more than _pieces + 2 chunks.
    chunk = F.when(F.col("_lo").isNull(), F.lit(0)).otherwise(
        F.least(F.greatest(raw, F.lit(-1)), F.col("_pieces")))
    return (joined.withColumn(CHUNK, chunk.cast("int"))
            .withColumn(HOT, F.col("_lo").isNotNull())
            .drop("_lo", "_width", "_pieces"))


_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def running_aggregates(df: DataFrame, keys: list[str], order: list[str],
                       specs: dict[str, tuple[str, Column]], *, inclusive: bool = True,
                       opts: SplitOptions | None = None, keep_chunks: bool = False) -> DataFrame:
    """Prefix aggregates per key in the given order, one value per row.

    ``specs`` maps an output name to ``(kind, expr)`` where kind is ``sum``,
    ``count`` (non-null values of expr), ``max`` or ``min``.  With
    ``inclusive=False`` a row sees only the rows before it.  Sums and extremes
    over no value are null; counts over no value are 0.  The order must be a
    total order (end it with a unique column).
    """
    base = with_chunks(df, keys, order[0], opts)
    value_cols, kinds = {}, {}
    for name, (kind, expr) in specs.items():
        if kind == "count":
            value_cols[name] = F.when(expr.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long")
            kinds[name] = "sum"
        else:
            value_cols[name] = expr
            kinds[name] = kind
    data = base.select("*", *[v.alias(f"_v_{n}") for n, v in value_cols.items()],
                       F.lit(1).alias("_is_data"))

    # One carry row per hot chunk: the aggregate of all earlier chunks of the key.
    totals = (data.where(F.col(HOT)).groupBy(*keys, CHUNK)
              .agg(*[_AGG[kinds[n]](f"_v_{n}").alias(f"_v_{n}") for n in value_cols]))
    earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.select(*keys, CHUNK,
                            *[_AGG[kinds[n]](f"_v_{n}").over(earlier).alias(f"_v_{n}") for n in value_cols],
                            F.lit(0).alias("_is_data"), F.lit(True).alias(HOT))

    both = data.unionByName(carries, allowMissingColumns=True)
    frame_end = Window.currentRow if inclusive else -1
    w = (Window.partitionBy(*keys, CHUNK, HOT).orderBy("_is_data", *order)
         .rowsBetween(Window.unboundedPreceding, frame_end))
    outs = []
    for name in value_cols:
        agg = _AGG[kinds[name]](f"_v_{name}").over(w)
        if specs[name][0] == "count":
            agg = F.coalesce(agg, F.lit(0)).cast("long")
        outs.append(agg.alias(name))
    result = both.select("*", *outs).where(F.col("_is_data") == 1)
    result = result.drop("_is_data", *[f"_v_{n}" for n in value_cols])
    return result if keep_chunks else result.drop(CHUNK, HOT)


def with_neighbors(df: DataFrame, keys: list[str], order: list[str],
                   fields: list[str], offsets: list[int],
                   opts: SplitOptions | None = None, keep_chunks: bool = False) -> DataFrame:
    """Add the values of the rows ``n`` places later (n > 0) or earlier (n < 0).

    For each field ``f`` and offset ``n`` the column is ``next{n}_f`` or
    ``prev{-n}_f``; it is null where the key has no such row.  The order must
    be a total order (end it with a unique column).
    """
    base = with_chunks(df, keys, order[0], opts)
    k_lead = max([n for n in offsets if n > 0], default=0)
    k_lag = max([-n for n in offsets if n < 0], default=0)
    # The hot flag is constant per key; as a partition column it lets the
    # border branch's filter on it run before this window, so that branch
    # sorts only the rows of hot keys.
    w = Window.partitionBy(*keys, CHUNK, HOT).orderBy(*order)
    w_all = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def name(f: str, n: int) -> str:
        return f"next{n}_{f}" if n > 0 else f"prev{-n}_{f}"

    def shifted(f: str, n: int, win) -> Column:
        return F.lead(f, n).over(win) if n > 0 else F.lag(f, -n).over(win)

    main = base.select("*", F.row_number().over(w).alias("_rn"), F.count(F.lit(1)).over(w_all).alias("_cnt"),
                       *[shifted(f, n, w).alias(name(f, n)) for f in fields for n in offsets])
    # A border row may need, or be needed by, a neighbour in another chunk.
    reach = max(k_lead, k_lag)
    border = F.col(HOT) & ((F.col("_rn") <= reach) | (F.col("_cnt") - F.col("_rn") < reach))
    inner = main.where(~border)

    # Border rows of hot chunks: recompute across chunks, over border rows only.
    wk = Window.partitionBy(*keys).orderBy(*order)
    edge = main.where(border)
    fixed_cols = []
    for f in fields:
        for n in offsets:
            needs = (F.col("_rn") + n > F.col("_cnt")) if n > 0 else (F.col("_rn") + n < 1)
            fixed_cols.append(F.when(needs, shifted(f, n, wk)).otherwise(F.col(name(f, n))).alias(name(f, n)))
    edge_fixed = edge.select(*[c for c in main.columns if c not in {name(f, n) for f in fields for n in offsets}],
                             *fixed_cols).select(*main.columns)
    result = inner.unionByName(edge_fixed).drop("_rn", "_cnt")
    return result if keep_chunks else result.drop(CHUNK, HOT)


def row_numbers(df: DataFrame, keys: list[str], order: list[str], name: str = "rn",
                opts: SplitOptions | None = None) -> DataFrame:
    """1-based position of each row within its key, in the given total order."""
    return running_aggregates(df, keys, order, {name: ("count", F.lit(1))}, opts=opts)
