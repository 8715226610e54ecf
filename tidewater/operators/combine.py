"""Merging streams: same-type unions and tagged carriers of two types."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenate frames of one schema by column name; duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def connect_tagged(left: DataFrame, right: DataFrame, left_tag: str, right_tag: str,
                   left_cols: list[str], right_cols: list[str], shared: list[str] | None = None,
                   left_name: str | None = None, right_name: str | None = None) -> DataFrame:
    """Carry two differently typed streams in one, without joining them.

    Each output row has ``side`` (the tag), the ``shared`` columns, and one
    struct per input (``left_name``/``right_name``), null for the other side.
    ``recover`` gives either input back.
    """
    shared = shared or []
    left_name = left_name or left_tag
    right_name = right_name or right_tag
    lstruct = F.struct(*[F.col(c) for c in left_cols])
    rstruct = F.struct(*[F.col(c) for c in right_cols])
    lside = left.select(F.lit(left_tag).alias("side"), *shared, lstruct.alias(left_name),
                        F.lit(None).cast(struct_type(right, right_cols)).alias(right_name))
    rside = right.select(F.lit(right_tag).alias("side"), *shared,
                         F.lit(None).cast(struct_type(left, left_cols)).alias(left_name),
                         rstruct.alias(right_name))
    return lside.unionByName(rside)


def struct_type(df: DataFrame, cols: list[str]) -> str:
    """DDL type of a struct of ``cols`` as typed in ``df``."""
    return "struct<" + ",".join(f"{c}:{df.schema[c].dataType.simpleString()}" for c in cols) + ">"


def recover(connected: DataFrame, tag: str, name: str, shared: list[str] | None = None) -> DataFrame:
    """The rows of one side, flattened back to that input's columns."""
    shared = shared or []
    return connected.where(F.col("side") == tag).select(*shared, f"{name}.*")
