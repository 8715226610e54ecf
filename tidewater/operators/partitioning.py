"""Redistributing rows: by key, evenly, or to every consumer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_by_key(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Hash-partition into ``n`` partitions so equal keys share one partition.

    Rows are unchanged.  A hot key makes its partition large by definition;
    use ``rebalance`` when co-location is not required.
    """
    return df.repartition(n, *keys)


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Spread rows evenly over ``n`` partitions regardless of key (round robin)."""
    return df.repartition(n)


def replicate_to_shards(df: DataFrame, n: int, shard_col: str = "shard") -> DataFrame:
    """Give each of ``n`` consumers every row, tagged with its shard number.

    The copies are made where the rows are, with no shuffle; the output has
    ``n`` times as many rows.
    """
    shards = F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(shard_col)
    return df.select(shards, "*").withColumn(shard_col, F.col(shard_col).cast("int"))


def partition_sizes(df: DataFrame) -> DataFrame:
    """Rows per partition, to check balance or co-location."""
    return df.groupBy(F.spark_partition_id().alias("partition")).count()
