"""Grouped tables as changelogs: how each row of a table of counts and sums changes as input arrives.

The input is a list of changes to groups: rows that come or go, and by how much
sums move.  Running totals per group give a group's row before and after each
change, and so the records: ``+I`` with a new row, ``-D`` with a row that is
gone, or ``-U`` with the old and ``+U`` with the new one.  Replaying the records
up to any point gives the table at that point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.sequence import SplitOptions, running_aggregates


def records(n: Column, change: Column, sums: dict[str, tuple[Column, Column]]) -> Column:
    """The change records of a group: an array of ``op, n, <sums>``.

    ``n`` is the group's number of rows after the change and ``change`` by how
    much it grew; ``sums`` maps a name to the same two values.
    """
    def record(op: str, old: bool) -> Column:
        return F.struct(F.lit(op).alias("op"), (n - change if old else n).alias("n"),
                        *((value - by if old else value).alias(name) for name, (value, by) in sums.items()))

    same = change == 0
    for _, by in sums.values():
        same = same & (by == 0)
    gone, new = n == 0, n == change
    none = F.filter(F.array(record("+I", False)), lambda _: F.lit(False))
    return F.when(same | gone & new, none).when(new, F.array(record("+I", False))).when(gone, F.array(record("-D", True))).otherwise(
        F.array(record("-U", True), record("+U", False)))


def grouped_changes(changes: DataFrame, keys: list[str], order: list[str], sums: list[str], opts: SplitOptions | None = None) -> DataFrame:
    """The changelog of a table with ``n`` and ``sums`` per group, from changes to groups.

    ``changes`` has ``n`` (rows added, negative for rows taken away) and, under
    their names, by how much the sums move; no value is null.  The order must
    be total.  Returns the ordering columns, ``part`` (counting the records of
    a change from 1), ``op``, the keys, ``n`` and the sums.
    """
    columns = list(dict.fromkeys([*order, *keys]))
    totals = running_aggregates(changes.select(*columns, "n", *sums), keys, order, {f"total_{name}": ("sum", F.col(name)) for name in ["n", *sums]}, opts=opts)
    made = records(F.col("total_n"), F.col("n"), {name: (F.col(f"total_{name}"), F.col(name)) for name in sums})
    return (totals.select(*columns, F.posexplode(made).alias("part", "record"))
            .select(*order, (F.col("part") + 1).alias("part"), "record.op", *(k for k in keys if k not in order), "record.n", *(f"record.{name}" for name in sums)))


def replayed(log: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """The table that a changelog leaves behind: each key's newest row, unless it is gone."""
    newest = log.groupBy(*keys).agg(F.max_by(F.struct("op", *values), F.struct(*order)).alias("newest"))
    return newest.where("newest.op <> '-D'").select(*keys, *(f"newest.{name}" for name in values))
