"""A training corpus from raw documents: filter, deduplicate, mix and pack.

Each stage takes the documents its predecessor kept and returns them with the
same columns; the last returns packed token sequences.  ``run`` writes every
stage's result to the shared scratch folder before the next one reads it, so
lost executors cost a stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.llm import line_dedup, mixing, ngram_join, packing, quality
from tidewater.llm.frames import join_checked, saved


def keep_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the quality policy."""
    return quality.passing_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier line of the corpus; documents keep their rows.

    Lines under five words stay: headings and short replies recur in sound texts.
    """
    return line_dedup.without_lines(docs, line_dedup.repeated_lines(docs, min_words=5))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    copies = ngram_join.near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return join_checked(docs, saved(copies, "near-duplicates"), ["doc_id"], "left_anti", 16)


def mix_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat and drop documents so that sources reach their target weights; rows without an id stay once."""
    mixed = mixing.mix_sources(docs, [3, 1, 2], 1.5).select("doc_id", F.col("copies").alias("_copies")).where("doc_id is not null").dropDuplicates(["doc_id"])
    return (join_checked(docs, saved(mixed, "mix"), ["doc_id"], "left", 32)
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.coalesce("_copies", F.lit(1))))).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run all stages on the documents table."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
