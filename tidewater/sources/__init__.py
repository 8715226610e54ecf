"""Readers: event tables (batch or stream), message topics and landing files."""

from tidewater.sources.tables import read_landing_stream, read_table, read_table_stream, table_path

__all__ = ["read_table", "read_table_stream", "read_landing_stream", "table_path"]
