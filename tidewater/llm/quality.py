"""Quality rules kept as a ledger of failure bits and measurements.

Every rule is evaluated once per document.  The ledger stores one bit per
failed rule next to the measurements, so that a policy is only a mask: it can
be changed, versioned or taken apart rule by rule without reading a text again.

A null text has no words.  Repeated rows are measured row by row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.llm.frames import slices
from tidewater.llm.words import Texts, is_space, lines, mix, windows, words

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stutter_words", "n_lines"]

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

# Bit numbers are part of the stored ledger: append rules, never renumber them.
# Each condition is whole-number arithmetic over the measurements and says when a document fails.
RULES: dict[str, tuple[int, str]] = {
    "few_words": (0, "n_words < 10"),
    "repeated_windows": (1, "100 * n_repeat_words > 20 * n_words"),
    "symbols": (2, "100 * n_symbols > 10 * n_words"),
    "duplicate_lines": (3, "100 * n_dup_lines > 50 * n_lines"),
    "stutter": (4, "100 * n_stutter_words > 30 * n_words"),
    "short_words": (5, "word_chars < 2 * n_words"),
    "long_words": (6, "word_chars > 15 * n_words"),
}

# A policy names the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "v1": tuple(RULES),
}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << RULES[rule][0] for rule in rules)


def _per_text(owner: np.ndarray, count: int) -> np.ndarray:
    return np.bincount(owner, minlength=count).astype(np.int64)


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """All measurements of a batch of texts."""
    texts = Texts.of(column)
    count, data = len(texts.starts), texts.data
    found = words(texts)
    hashes, owner = found.hashes(texts), found.owners()

    def total(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[ends] - sums[starts]

    rows = lines(texts)
    row_owner = rows.owners()
    solid = np.searchsorted(found.starts, rows.ends) > np.searchsorted(found.starts, rows.starts)
    row_owner = row_owner[solid]
    row_keys = mix(rows.hashes(texts)[solid] ^ mix(row_owner.astype(np.uint64)))
    first_rows = np.unique(row_keys, return_index=True)[1]

    grams, begin = windows(hashes, found.first, 5)
    sizes = np.diff(begin)
    gram_owner = np.repeat(np.arange(count), sizes)
    _, where, times = np.unique(mix(grams ^ mix(gram_owner.astype(np.uint64))), return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[where] > 1)
    again += (found.first[:-1] - begin[:-1])[gram_owner[again]]
    covered = np.zeros(len(hashes), dtype=bool)
    for i in range(5):
        covered[again + i] = True

    same = np.zeros(len(hashes), dtype=bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    letters = ~is_space(data) & ((data & 0xC0) != 0x80)
    return {
        "n_words": np.diff(found.first).astype(np.int64),
        "word_chars": total(letters, texts.starts, texts.ends),
        "n_symbols": total(SYMBOLS[data], texts.starts, texts.ends),
        "n_dup_lines": _per_text(row_owner, count) - _per_text(row_owner[first_rows], count),
        "n_repeat_words": _per_text(owner[covered], count),
        "n_stutter_words": _per_text(owner[same], count),
        "n_lines": _per_text(row_owner, count),
    }


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, every measurement, and ``failed``, the bits of the rules it fails.

    Measurements: words; code points in words; characters ``#*$%&|<>``; lines
    with a word that equal an earlier line; words in five-word windows found
    twice or more in the text; words equal to the word before; lines with a word.
    """
    return _ledger(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))).withColumnRenamed("id", id_col)


def _ledger(source: DataFrame) -> DataFrame:
    """The ledger of ``text``, next to all other columns."""
    others = [field for field in source.schema if field.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            found = measure(piece.column("text"))
            yield pa.RecordBatch.from_arrays([*(piece.column(field.name) for field in others), *(pa.array(found[m]) for m in MEASURES)],
                                             [*(field.name for field in others), *MEASURES])

    schema = StructType([*others, *(StructField(m, LongType()) for m in MEASURES)])
    bits = " | ".join(f"if({condition}, {1 << bit}L, 0L)" for bit, condition in RULES.values())
    return source.mapInArrow(run, schema).withColumn("failed", F.expr(bits))


def passing_documents(docs: DataFrame, policy: str = "v1", text_col: str = "text") -> DataFrame:
    """The rows whose text passes a policy, with all their columns."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return _ledger(docs.select(F.col(text_col).cast("string").alias("text"), row.alias("row"))).where(passes(policy)).select("row.*")


def passes(policy: str = "v1") -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy])).cast("long")) == 0


def ablations(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """What each rule of a policy does: ``rule, failed_docs, only_docs``.

    ``failed_docs`` fail the rule; ``only_docs`` fail no other rule of the
    policy, so dropping the rule would keep them.  The ledger is first counted
    by its bits, which leaves at most one row per combination of rules.
    """
    chosen = mask(POLICIES[policy])
    combos = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(chosen).cast("long")).alias("bits")).agg(F.count("*").alias("docs"))
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << RULES[rule][0]).cast("long").alias("bit"))
                      for rule in POLICIES[policy]])
    return (combos.select("bits", "docs", F.explode(rules).alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("docs"))), F.lit(0)).alias("failed_docs"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("docs"))), F.lit(0)).alias("only_docs")))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger of all documents with the verdicts of the base policy and of policy v1."""
    ledger = rule_ledger(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return ledger.select("doc_id", *MEASURES, "failed", (~passes("base")).alias("base_failed"), passes("v1").alias("kept"))
