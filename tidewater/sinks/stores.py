"""Key-value stores, search indexes and keyed topics behind caller clients.

The caller passes a factory that builds a client on the executor.  Clients
need only the few methods used here:

* key-value: ``set_many({key: value})`` and ``hset_many(name, {field: value})``
* search index: ``bulk_index([(index, doc_id, body)])``
* keyed topic: ``send_many([(key, value)])``

Every write is keyed (store key, hash field, document id, message key), so
replaying a batch after a failure leaves the same final content.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row


def _per_partition(df: DataFrame, factory: Callable[[], object], send, batch_size: int) -> None:
    def run(rows: Iterable[Row]) -> None:
        client = factory()
        try:
            batch = []
            for row in rows:
                batch.append(row)
                if len(batch) >= batch_size:
                    send(client, batch)
                    batch = []
            if batch:
                send(client, batch)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    df.foreachPartition(run)


def write_kv(df: DataFrame, key_col: str, value_col: str, factory: Callable[[], object],
             batch_size: int = 500) -> None:
    """SET ``key -> value`` for every row (one pipeline per batch)."""
    _per_partition(df.select(key_col, value_col), factory,
                   lambda c, rows: c.set_many({r[0]: r[1] for r in rows}), batch_size)


def write_hash(df: DataFrame, name_col: str, field_col: str, value_col: str, factory: Callable[[], object],
               batch_size: int = 500) -> None:
    """HSET ``name field value`` for every row."""
    def send(client, rows):
        by_name: dict[str, dict] = {}
        for r in rows:
            by_name.setdefault(r[0], {})[r[1]] = r[2]
        for name, fields in by_name.items():
            client.hset_many(name, fields)
    _per_partition(df.select(name_col, field_col, value_col), factory, send, batch_size)


def write_index(df: DataFrame, factory: Callable[[], object], batch_size: int = 500) -> None:
    """Bulk index ``(index, doc_id, body)`` rows."""
    _per_partition(df.select("index", "doc_id", "body"), factory,
                   lambda c, rows: c.bulk_index([tuple(r) for r in rows]), batch_size)


def write_keyed_messages(df: DataFrame, key_col: str, value_col: str, factory: Callable[[], object],
                         batch_size: int = 500) -> None:
    """Send ``(key, value)`` messages; a compacted topic keeps the last per key."""
    _per_partition(df.select(key_col, value_col), factory,
                   lambda c, rows: c.send_many([tuple(r) for r in rows]), batch_size)


def stream_into(stream: DataFrame, writer: Callable[[DataFrame], None], checkpoint: str,
                output_mode: str = "update"):
    """Run a batch writer on every micro-batch of ``stream``.

    Returns the ``DataStreamWriter``; call ``.start()`` or choose a trigger
    first.  With keyed targets a replayed micro-batch is harmless.
    """
    return (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, _epoch: writer(batch)))


def to_json_messages(df: DataFrame, key_col: str | None = None) -> DataFrame:
    """Rows as broker messages: ``value`` is the row as JSON (null fields
    omitted), ``key`` the key column's text or null."""
    from pyspark.sql import functions as F
    key = F.col(key_col).cast("string") if key_col else F.lit(None).cast("string")
    return df.select(key.alias("key"), F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value"))


def write_topic(messages: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Send ``key, value`` rows to a broker topic (connector jar required).

    A batch frame is written at once; for a stream the ``DataStreamWriter``
    is returned for the caller to start.
    """
    if messages.isStreaming:
        return (messages.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("topic", topic).option("checkpointLocation", checkpoint))
    messages.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None
