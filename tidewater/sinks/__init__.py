"""Writers: delimited and text files, key-value stores, a search index,
JDBC tables, keyed message topics and user-written sinks.

Transport clients (key-value store, search index, message broker) are
supplied by the caller as factories; the jobs here shape the payload,
batch it per partition and keep replays idempotent where the target allows.
"""
