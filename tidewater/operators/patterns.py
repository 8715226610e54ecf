"""Event-sequence patterns of fixed length over each key's ordered rows.

A pattern is a list of named stages, each with a condition on one row.

* ``strict`` contiguity: stage ``i`` is the row exactly ``i`` places after the
  first stage's row (``next`` in pattern languages).
* ``relaxed`` contiguity: stage ``i`` is the first later row that satisfies
  its condition; rows in between are skipped (``followedBy``).

Every row that satisfies the first stage starts its own attempt, so matches
overlap.  An optional ``within`` bound limits last-minus-first of a time
column.  The result has one row per match: the key columns and one struct per
stage holding the requested fields; build any output from them with
``select`` (the pattern's select function).

Everything is built from the skew-safe neighbour and prefix scans of
``operators.sequence``; no automaton and no per-key Python are needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.sequence import SplitOptions, order_number, running_aggregates, with_neighbors


@dataclass
class Stage:
    """A named pattern stage and its condition on one row."""
    name: str
    condition: Column


@dataclass
class Within:
    """``last.<column> - first.<column>`` must be below ``bound``
    (or at most ``bound`` when ``inclusive``)."""
    column: str
    bound: float
    inclusive: bool = False


def _within_ok(first: Column, last: Column, within: Within | None) -> Column:
    if within is None:
        return F.lit(True)
    diff = last - first
    return diff <= F.lit(within.bound) if within.inclusive else diff < F.lit(within.bound)


def match_pattern(df: DataFrame, keys: list[str], order: list[str], stages: list[Stage],
                  fields: list[str], contiguity: str = "strict", within: Within | None = None,
                  opts: SplitOptions | None = None) -> DataFrame:
    """All matches of ``stages``; see the module notes for the semantics."""
    if contiguity == "strict":
        return _strict(df, keys, order, stages, fields, within, opts)
    if contiguity == "relaxed":
        return _relaxed(df, keys, order, stages, fields, within, opts)
    raise ValueError(f"unknown contiguity {contiguity!r}")


def _strict(df, keys, order, stages, fields, within, opts):
    flags = [f"_c{i}" for i in range(len(stages))]
    marked = df.select(*keys, *[c for c in dict.fromkeys(order + fields) if c not in keys],
                       *[F.coalesce(s.condition, F.lit(False)).alias(f) for s, f in zip(stages, flags)])
    offsets = list(range(1, len(stages)))
    carried = list(dict.fromkeys(fields + flags[1:] + ([within.column] if within else [])))
    nb = with_neighbors(marked, keys, order, carried, offsets, opts=opts) if offsets else marked
    cond = F.col(flags[0])
    for i in offsets:
        cond = cond & F.coalesce(F.col(f"next{i}_{flags[i]}"), F.lit(False))
    if within:
        last = within.column if not offsets else f"next{offsets[-1]}_{within.column}"
        cond = cond & _within_ok(F.col(within.column), F.col(last), within)
    structs = [F.struct(*[F.col(f) for f in fields]).alias(stages[0].name)]
    for i in offsets:
        structs.append(F.struct(*[F.col(f"next{i}_{f}").alias(f) for f in fields]).alias(stages[i].name))
    return nb.where(cond).select(*keys, *structs)


def repeated_relaxed(df: DataFrame, keys: list[str], order: list[str], condition: Column,
                     times: int, fields: list[str], names: list[str] | None = None,
                     within: Within | None = None, opts: SplitOptions | None = None) -> DataFrame:
    """``times`` rows that all satisfy one condition, others allowed between.

    With one condition for every stage, the rows that fail it can never take
    part, so they are filtered out first and the stages become neighbours.
    """
    names = names or [f"s{i + 1}" for i in range(times)]
    kept = df.where(F.coalesce(condition, F.lit(False)))
    stages = [Stage(n, F.lit(True)) for n in names]
    return _strict(kept, keys, order, stages, fields, within, opts)


def _relaxed(df, keys, order, stages, fields, within, opts):
    """Distinct stage conditions: chain "first later row satisfying c_i".

    A row is identified by its key and ordering values.  For every row and
    stage ``i``, a prefix minimum in reversed order finds the next row
    satisfying ``c_i``, with its fields, so two stages need no join.  Each
    further stage is found with an equi-join on the identity of the row of
    the stage before.  Fields must be of types that can be ordered.
    """
    flags = [f"_c{i}" for i in range(len(stages))]
    base = df.select("*", *[F.coalesce(s.condition, F.lit(False)).alias(f) for s, f in zip(stages, flags)])
    reverse = [f"_rev{i}" for i in range(len(order))]
    base = base.select("*", *[(-order_number(df, c)).alias(r) for c, r in zip(order, reverse)])
    cols = list(dict.fromkeys(fields + ([within.column] if within else [])))
    row = F.struct(*[F.col(f) for f in cols])
    # No two rows of a key are equal in the first part, so the minimum never compares fields.
    found = F.struct(F.struct(*order).alias("at"), row.alias("row"))
    nxt = {f"_nx{i}": ("min", F.when(F.col(flags[i]), found)) for i in range(1, len(stages))}
    table = running_aggregates(base, keys, reverse, nxt, inclusive=False, opts=opts) if nxt else base
    current = table.where(F.col(flags[0])).select(*keys, row.alias(stages[0].name), *list(nxt)[:1])
    for i in range(1, len(stages)):
        current = current.where(F.col(f"_nx{i}").isNotNull()).withColumn(stages[i].name, F.col(f"_nx{i}.row"))
        if i + 1 < len(stages):
            # Keys inside the struct are compared with null equal to null.
            after = table.where(F.col(flags[i])).select(F.struct(*keys, F.struct(*order).alias("at")).alias("_row"), f"_nx{i + 1}")
            current = current.withColumn("_row", F.struct(*keys, F.col(f"_nx{i}.at").alias("at"))).join(after, "_row").drop("_row")
        current = current.drop(f"_nx{i}")
    cond = F.lit(True)
    if within:
        cond = _within_ok(F.col(f"{stages[0].name}.{within.column}"),
                          F.col(f"{stages[-1].name}.{within.column}"), within)
    out = current.where(cond).select(*keys, *[s.name for s in stages])
    if within and within.column not in fields:
        out = out.select(*keys, *[F.struct(*[F.col(f"{s.name}.{f}").alias(f) for f in fields]).alias(s.name)
                                  for s in stages])
    return out


def next_event_status(df: DataFrame, keys: list[str], order: list[str], is_start: Column,
                      is_end: Column, ts: str, bound: float, fields: list[str],
                      opts: SplitOptions | None = None) -> DataFrame:
    """Classify every start row by the key's next row (any kind).

    ``paid``-style ``matched`` if the next row is an end row less than
    ``bound`` later; ``timeout`` if there is no next row or it comes
    ``bound`` or more later; otherwise ``broken``.  Adds ``status`` and the
    next row's fields as ``next1_<field>``.  The end of input expires every
    open start row.
    """
    marked = df.withColumn("_end", F.coalesce(is_end, F.lit(False)))
    carried = list(dict.fromkeys(fields + [ts, "_end"]))
    nb = with_neighbors(marked, keys, order, carried, [1], opts=opts)
    nxt_ts = F.col(f"next1_{ts}")
    status = (F.when(nxt_ts.isNull() | (nxt_ts - F.col(ts) >= F.lit(bound)), F.lit("timeout"))
              .when(F.col("next1__end"), F.lit("matched"))
              .otherwise(F.lit("broken")))
    return (nb.where(F.coalesce(is_start, F.lit(False))).withColumn("status", status)
            .drop("_end", "next1__end"))
