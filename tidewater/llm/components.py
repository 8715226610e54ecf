"""Connected components of links between ids, by repeated joins on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidewater.llm.frames import saved


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the smallest id around each node: the larger neighbours, or the smaller ones and the node itself."""
    if larger:
        near = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = near.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    joined = near.join(lowest, "a")
    if larger:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(lowest.select("a", F.col("low").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in the links ``a, b``; a component is named by its smallest id.

    Alternates two star steps until the links no longer change; the number of
    steps grows with the logarithm of a component's width.  Each step's links
    are written out, so a lost executor repeats one step at most.  Ids that
    are null or linked to themselves only are left out.
    """
    edges = saved(links.select("a", "b").where("a <> b").distinct(), "links")

    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before = state(edges)
    while before[0]:
        edges = saved(_star(_star(edges, larger=True), larger=False), "links")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
