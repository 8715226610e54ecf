"""Text quality by compression: does a text shrink more with a dictionary of good texts or of bad ones?

Two Zstandard dictionaries are built from labelled texts, one from good and one
from bad ones.  A text is cut into pieces of ``PIECE_BYTES``, and each piece is
compressed with either dictionary; a longer piece would mostly repeat itself
and hide what the dictionaries know.  The difference of the two compressed
sizes, divided by the text's size, becomes a score between 0 and 1 through a
logistic curve fitted on labelled texts that no dictionary has seen.  The curve
also sees how small the text became, since a text that only repeats itself
leaves no difference to either dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidewater.llm.frames import saved, slices

PIECE_BYTES = 1024
DICTIONARY_BYTES = 112_640
# What is learned comes from this many labelled texts of each kind, this many of their lines (long ones cut into pieces),
# and this many measured texts.  They are picked by a hash; with fewer labels, all are used.
SAMPLE_TEXTS, SAMPLE_PARTS, SAMPLE_MEASURED = 4_000, 40_000, 50_000
# Counts as part of every text, so that a few bytes more or less decide nothing about very short texts.
FIXED_BYTES = 32


@dataclass
class Curve:
    """``1 / (1 + exp(-(by_difference * difference + by_remainder * remainder + offset)))``"""

    by_difference: float
    by_remainder: float
    offset: float

    def score(self, difference: Column, remainder: Column) -> Column:
        return 1 / (1 + F.exp(-(self.by_difference * difference + self.by_remainder * remainder + self.offset)))


def _pieces(text: bytes | None) -> list[bytes]:
    return [text[at:at + PIECE_BYTES] for at in range(0, len(text or b""), PIECE_BYTES)]


def _in_dictionaries(doc_id: Column) -> Column:
    """Half of the labelled texts fill the dictionaries, the others fit the curve."""
    return F.pmod(F.xxhash64(doc_id), F.lit(2)) == 0


def build_dictionaries(docs: DataFrame, labels: DataFrame) -> dict[int, bytes]:
    """The dictionary for each label, 1 and 0, from ``doc_id, text`` and ``doc_id, quality``; empty where no text has the label.

    Lines that good and bad texts share, such as licence lines and quoted
    passages, tell nothing about either and stay out.
    """
    chosen = [labels.where((F.col("quality") == label) & _in_dictionaries(F.col("doc_id"))).select("doc_id", "quality").distinct()
              .orderBy(F.xxhash64("doc_id", F.lit(1))).limit(SAMPLE_TEXTS) for label in (1, 0)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column("text").cast(pa.large_binary()), batch.column("quality")):
                parts = [part for line in (text.as_py() or b"").split(b"\n") for part in _pieces(line)]
                yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary()), pa.array([label.as_py()] * len(parts), pa.int32())], ["part", "quality"])

    labelled = (docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id")
                .select("text", F.col("quality").cast("int")).mapInArrow(cut, "part binary, quality int"))
    parts = saved(labelled.groupBy("part").agg(F.min("quality").alias("quality"), F.max("quality").alias("other")).where("quality = other"), "labelled-lines")
    dictionaries = {}
    for label in (1, 0):
        sample = [bytes(row.part) for row in parts.where(F.col("quality") == label).orderBy(F.xxhash64("part"), "part").limit(SAMPLE_PARTS).select("part").collect()]
        try:
            dictionaries[label] = zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
        except (ValueError, zstandard.ZstdError):
            # Too few texts to choose from: the texts themselves are the dictionary.
            dictionaries[label] = b"\n".join(sample)[-DICTIONARY_BYTES:]
    return dictionaries


def size_differences(docs: DataFrame, dictionaries: dict[int, bytes]) -> DataFrame:
    """``doc_id, difference, remainder`` for every whole text, per byte of it.

    ``difference`` is how much smaller the good dictionary makes it than the
    bad one, ``remainder`` its size with the good one.
    """
    sent = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        good, bad = (zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(sent.value[label]), write_dict_id=False, write_content_size=False)
                     for label in (1, 0))
        for batch in slices(batches, "text"):
            sizes = np.zeros((3, len(batch)))
            for i, text in enumerate(batch.column("text").cast(pa.large_binary())):
                pieces = _pieces(text.as_py())
                sizes[:, i] = [sum(len(kind.compress(piece)) for piece in pieces) for kind in (good, bad)] + [FIXED_BYTES + sum(map(len, pieces))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array((sizes[1] - sizes[0]) / sizes[2]), pa.array(sizes[0] / sizes[2])],
                                             ["doc_id", "difference", "remainder"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {kind}, difference double, remainder double")


def fit_curve(measured: DataFrame, labels: DataFrame) -> Curve:
    """The curve for the labelled texts outside the dictionaries; without both labels among them, it scores by sign alone."""
    sample = (measured.join(labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality")), "doc_id")
              .where(~_in_dictionaries(F.col("doc_id"))).orderBy(F.xxhash64("doc_id", F.lit(2))).limit(SAMPLE_MEASURED)
              .select("difference", "remainder", F.col("quality").cast("double")).toPandas())
    y = sample["quality"].to_numpy()
    if len(set(y)) < 2:
        return Curve(100.0, 0.0, 0.0)
    terms = np.stack([100 * sample["difference"], 10 * sample["remainder"], np.ones(len(y))])
    found, penalty = np.zeros(3), np.array([1e-2, 1e-2, 1e-4])
    for _ in range(50):  # Newton steps of a logistic regression that is kept from growing without bound
        chance = 1 / (1 + np.exp(-np.clip(found @ terms, -500, 500)))
        slope = terms @ (y - chance) - penalty * found
        curvature = (terms * (chance * (1 - chance))) @ terms.T + np.diag(penalty)
        step = np.linalg.solve(curvature, slope)
        found = found + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return Curve(float(100 * found[0]), float(10 * found[1]), float(found[2]))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: how likely its text is to be labelled good (1) in ``labels`` (``doc_id, quality``).

    Only texts count, not ids, sources or languages.  Null texts are empty, and
    empty texts get the score of a text of which nothing remains.
    Labels other than 0 and 1 are ignored; of an id's different labels the
    smallest fits the curve.  Repeated rows are scored alike, each.  Without
    labels, every score is 0.5.
    """
    measured = saved(size_differences(docs, build_dictionaries(docs, labels)), "size-differences")
    return measured.select("doc_id", fit_curve(measured, labels).score(F.col("difference"), F.col("remainder")).alias("score"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents by what the labels outside every fifth part of the ids teach.

    ``held_out`` marks that fifth, on which the score can be judged, and
    ``predicted`` is 1 from a score of 0.3 up.
    """
    docs, labels = (spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return (quality_scores(docs, labels.where(~held_out)).withColumn("held_out", held_out)
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))
