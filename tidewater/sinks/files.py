"""File sinks: delimited text without header, and one-value-per-line text."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_lines(df: DataFrame, column: str, path: str, mode: str = "overwrite") -> None:
    """Write the values of ``column`` as text files, one value per line."""
    df.select(column).write.mode(mode).text(path)


def write_delimited(df: DataFrame, path: str, sep: str = "|", mode: str = "overwrite") -> None:
    """Write rows as delimited text with no header and no quoting."""
    (df.write.mode(mode).option("header", "false").option("sep", sep)
     .option("quote", "\u0000").option("escape", "\u0000").csv(path))


def stream_lines(df: DataFrame, column: str, path: str, checkpoint: str):
    """Streaming form of ``write_lines``: an append-only text sink."""
    return (df.select(column).writeStream.format("text").option("path", path)
            .option("checkpointLocation", checkpoint).outputMode("append"))


def write_labeled(df: DataFrame, label: str, path: str, fmt: str = "parquet") -> None:
    """Append results under a label (a ``label=<name>`` folder), so several
    outputs of one job can share a result table."""
    from pyspark.sql import functions as F
    df.withColumn("label", F.lit(label)).write.mode("append").partitionBy("label").format(fmt).save(path)
