"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words.  Its documents first get the whole
copies that the target allows all of them; for the rest of the target they are
ranked by random odds divided by inclusion odds, and taken from the top until
the target is met.  A document that does not fit is passed over.  Unless the
caller weighs the documents, inclusion odds grow with the logarithm of their
length.  The random numbers are hashes of the document ids, so a rerun takes
the same documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidewater.llm.frames import join_checked, saved, slices
from tidewater.llm.words import Texts, words

# The ranking is summed over this many ranges first, so that only the range with the cut is put in order.
RANGES = 4096
MAX_COPIES = 2
# So often the ranking is walked through for documents that still fit.
PASSES = 3


def source_targets(sizes: DataFrame, weights: list[int], share: float) -> DataFrame:
    """``key, source_size, target`` per source from rows ``key, source, size``.

    Sources in code point order (null last) take the weights in turn.  Together
    their targets are ``share`` of all words; none exceeds ``MAX_COPIES`` times
    its source, and what it would get beyond goes to the others by weight.
    """
    total = sizes.groupBy("key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    # One row per source from here on, so one task can order them.
    every = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = (total.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")))
                .withColumn("most", F.col("source_size") * float(MAX_COPIES)))
    # Sources fill up in the order of most / weight; a source is full if the words given out reach its own level.
    earlier = every.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    level = F.col("most") / F.col("weight")
    filled = (weighted.withColumn("given", F.sum("source_size").over(every) * float(share))
              .withColumn("left", F.col("given") - F.coalesce(F.sum("most").over(earlier), F.lit(0.0)))
              .withColumn("open", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
              .withColumn("full", level * F.col("open") <= F.col("left")))
    common = F.max(F.when(~F.col("full"), F.col("left") / F.col("open"))).over(every)
    return filled.select("key", "source_size", F.when(F.col("full"), F.col("most")).otherwise(
        F.least(F.col("most"), common * F.col("weight"))).alias("target"))


def _uniform(ids: Column, seed: int) -> Column:
    """A number in (0, 1) from a hash of the id."""
    return (F.shiftrightunsigned(F.xxhash64(ids, F.lit(seed)), 12).cast("double") + 0.5) / float(1 << 52)


def _take(ranked: DataFrame) -> DataFrame:
    """Set ``extra`` to 1 for documents that fit into what is left of their source's target, by rank up to the first that does not."""
    room = saved(ranked.groupBy("key").agg((F.first("rest") - F.sum(F.col("size") * F.col("extra"))).alias("room")), "room")
    fits = (F.col("extra") == 0) & F.col("rank").isNotNull() & (F.col("size") <= F.col("room"))
    rows = join_checked(ranked, room, ["key"], "inner", 64).withColumn("fits", fits)
    in_order = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut = saved(rows.where("fits").groupBy("key", "range", "room").agg(F.sum("size").alias("words"))
                .withColumn("sum", F.sum("words").over(in_order)).where("sum > room")
                .groupBy("key").agg(F.min(F.struct("range", F.col("sum") - F.col("words"))).alias("cut"))
                .select("key", F.col("cut.range").alias("cut_range"), F.col("cut.col2").alias("before")), "cuts")
    placed = join_checked(rows, cut, ["key"], "left", 64).withColumn("at_cut", F.coalesce(F.col("fits") & (F.col("range") == F.col("cut_range")), F.lit(False)))
    exact = Window.partitionBy("key").orderBy("rank", "row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = placed.where("at_cut").withColumn("extra", (F.col("before") + F.sum("size").over(exact) <= F.col("room")).cast("int"))
    above = F.col("fits") & (F.col("cut_range").isNull() | (F.col("range") < F.col("cut_range")))
    outside = placed.where("not at_cut").withColumn("extra", F.when(above, 1).otherwise(F.col("extra")))
    return saved(inside.unionByName(outside).select(*ranked.columns), "ranked")


def mix_sources(docs: DataFrame, weights: list[int], share: float, seed: int = 1, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", odds_col: str | None = None) -> DataFrame:
    """``<id>, source, size, source_size, target, copies, taken`` for every document row.

    ``size`` is the text's number of words (0 for null), ``copies`` (0 to 2)
    how often the mix takes the document, ``taken`` their product.  Per source,
    ``taken`` adds up to the target but for less than half a small document.
    ``odds_col`` names a positive weight that multiplies a document's odds of
    being taken, in place of the logarithm of its length; null counts as 1.  A
    null source is a source of its own.  Rows that repeat an id share its
    random number, and each is a document.
    """
    odds = F.coalesce(F.col(odds_col).cast("double"), F.lit(1.0)) if odds_col else F.lit(None).cast("double")
    source = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), odds.alias("odds"),
                         F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            sizes = np.diff(words(Texts.of(piece.column("text"))).first)
            yield pa.RecordBatch.from_arrays([*piece.columns[:3], pa.array(sizes)], ["id", "source", "odds", "size"])

    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    sizes = saved(source.mapInArrow(count, f"id {kind}, source string, odds double, size long").withColumn("key", key)
                  .withColumn("odds", F.coalesce("odds", F.log2(F.col("size") + 2.0))).withColumn("row", F.monotonically_increasing_id()), "sizes")
    targets = saved(source_targets(sizes, weights, share)
                    .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
                    .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "targets")

    part = F.col("rest") / F.col("source_size")
    random = _uniform(F.col("id"), seed)
    rank = random / (1 - random) / (F.col("odds") * part / (1 - part))
    ranked = (join_checked(sizes, targets, ["key"], "inner", 128)
              .withColumn("rank", F.when((F.col("rest") > 0) & (F.col("size") > 0), rank)).withColumn("extra", F.lit(0))
              .withColumn("range", F.floor(F.col("rank") / (1 + F.col("rank")) * RANGES).cast("int"))
              .select("id", "source", "size", "key", "row", "source_size", "target", "whole", "rest", "rank", "range", "extra"))
    for _ in range(PASSES):
        ranked = _take(ranked)

    # One more document closes what is left of the target, if its size comes nearer than leaving the gap.
    gap = saved(ranked.groupBy("key").agg((F.first("rest") - F.sum(F.col("size") * F.col("extra"))).alias("gap")).where("gap > 0"), "gaps")
    away = F.abs(F.col("size") - F.col("gap"))
    last = saved(join_checked(ranked.where("extra = 0 and rank is not null"), gap, ["key"], "inner", 64).where(away < F.col("gap"))
                 .groupBy("key").agg(F.min(F.struct(away.alias("away"), "rank", "row")).alias("last")).select("key", F.col("last.row").alias("last_row")), "last")
    copies = F.col("whole") + F.when(F.col("row") == F.col("last_row"), 1).otherwise(F.col("extra"))
    return (join_checked(ranked, last, ["key"], "left", 64).withColumn("copies", copies.cast("int"))
            .select(F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mix of all documents at source weights 3, 1, 2 in turn, with one and a half times the corpus's words."""
    return mix_sources(spark.read.parquet(f"{base_dir}/documents.parquet"), [3, 1, 2], 1.5)
