"""Appending rows to a relational table over JDBC.

Connection options (URL, user, password, driver) come from the caller.  Spark
opens one connection per partition and inserts in batches.  On a stream each
micro-batch is appended inside ``foreachBatch``: rows are written at least
once across restarts, exactly once when the table has a unique key on the
arrival column and the caller uses an idempotent insert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_jdbc(df: DataFrame, url: str, table: str, options: dict[str, str] | None = None,
                batch_size: int = 1000) -> None:
    """Append ``df`` to ``table`` at ``url`` with the caller's options."""
    writer = df.write.mode("append").format("jdbc").option("url", url).option("dbtable", table) \
        .option("batchsize", str(batch_size))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()


def stream_jdbc(stream: DataFrame, url: str, table: str, checkpoint: str,
                options: dict[str, str] | None = None):
    """Streaming form: returns the ``DataStreamWriter`` to start."""
    return (stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, _epoch: append_jdbc(batch, url, table, options)))
