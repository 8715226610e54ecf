"""User-written stores that get a job's rows in two steps, so that they show all of them once or none.

Tasks stage their rows where no reader of the store sees them.  When all tasks
are done, the driver publishes what they staged; if the job fails, it discards
it.  This runs as a Spark data source, whose writer passes the names of what
was staged to the driver, never the rows.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType


class StagedStore:
    """Subclass: where rows go, and how they are published."""

    def stage(self, batches: Iterator[pa.RecordBatch]) -> str | None:
        """Take a task's rows, out of readers' sight; returns the name of what was staged, or None for no rows."""
        raise NotImplementedError

    def publish(self, names: list[str]) -> None:
        """Show what the job's tasks staged."""
        raise NotImplementedError

    def discard(self, names: list[str]) -> None:
        """Forget what the tasks of a failed job staged."""


class ParquetStore(StagedStore):
    """Parquet files in a folder of any file system that Arrow knows, such as ``file:``, ``hdfs:`` or ``s3:``.

    Files wait in the sub-folder ``_staged``, which readers skip.  What a killed
    task left there stays out of sight.
    """

    def __init__(self, folder: str):
        self.folder = folder if ":" in folder else f"file://{folder}"

    def _open(self) -> tuple[pa.fs.FileSystem, str]:
        return pa.fs.FileSystem.from_uri(self.folder)

    def stage(self, batches: Iterator[pa.RecordBatch]) -> str | None:
        system, folder = self._open()
        name, writer = f"{uuid.uuid4().hex}.parquet", None
        for batch in batches:
            if writer is None:
                system.create_dir(f"{folder}/_staged")
                writer = pq.ParquetWriter(system.open_output_stream(f"{folder}/_staged/{name}"), batch.schema)
            writer.write_batch(batch)
        if writer is None:
            return None
        writer.close()
        return name

    def publish(self, names: list[str]) -> None:
        system, folder = self._open()
        for name in names:
            system.move(f"{folder}/_staged/{name}", f"{folder}/{name}")

    def discard(self, names: list[str]) -> None:
        system, folder = self._open()
        for name in names:
            system.delete_file(f"{folder}/_staged/{name}")


@dataclass
class _Staged(WriterCommitMessage):
    name: str | None


class _Writer(DataSourceArrowWriter):
    def __init__(self, store: StagedStore):
        self.store = store

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        return _Staged(self.store.stage(batch for batch in iterator if len(batch)))

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        self.store.publish([message.name for message in messages if message and message.name])

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        self.store.discard([message.name for message in messages if message and message.name])


class StagedSource(DataSource):
    """The data source ``staged_store``; its option ``store`` is a pickled ``StagedStore``."""

    @classmethod
    def name(cls) -> str:
        return "staged_store"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        return _Writer(cloudpickle.loads(base64.b64decode(self.options["store"])))


def write_staged(df: DataFrame, store: StagedStore) -> None:
    """Write all rows of ``df`` to ``store``, once each."""
    df.sparkSession.dataSource.register(StagedSource)
    df.write.format(StagedSource.name()).mode("append").option("store", base64.b64encode(cloudpickle.dumps(store)).decode()).save()
