"""Rows handed to a caller's own writer, all of them or none."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceWriter, WriterCommitMessage


def deliver(df: DataFrame, writer: DataSourceWriter) -> None:
    """Hand every row to ``writer``.

    ``write`` runs once for each partition, on the executors, and again where a task failed. ``commit`` runs once at the
    end with the messages of the tasks that count, and ``abort`` instead of it if the run failed.
    """
    class Caller(DataSource):
        @classmethod
        def name(cls) -> str:
            return "caller"

        def writer(self, schema, overwrite):
            return writer

    df.sparkSession.dataSource.register(Caller)
    df.write.format("caller").mode("append").save()


@dataclass
class Part(WriterCommitMessage):
    """Name of a file that a task has finished."""
    name: str | None


class FolderWriter(DataSourceArrowWriter):
    """Parquet files that appear in ``folder`` all at once.

    Tasks write into a folder beside it, which all machines must share. The commit drops what failed attempts left there and
    gives it the final name. ``folder`` is an absolute path or an address and must not exist yet.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self.staged = f"{folder}.staged-{uuid.uuid4().hex}"

    def write(self, batches: Iterator[pa.RecordBatch]) -> Part:
        store, staged = fs.FileSystem.from_uri(self.staged)
        out, name = None, f"part-{uuid.uuid4().hex}.parquet"
        try:
            for batch in batches:
                if out is None:
                    store.create_dir(staged)
                    out = pq.ParquetWriter(os.path.join(staged, name), batch.schema, filesystem=store)
                out.write_batch(batch)
        finally:
            if out is not None:
                out.close()
        return Part(name if out is not None else None)

    def commit(self, messages: list[Part | None]) -> None:
        store, staged = fs.FileSystem.from_uri(self.staged)
        folder = fs.FileSystem.from_uri(self.folder)[1]
        if store.get_file_info(folder).type != fs.FileType.NotFound:
            raise FileExistsError(self.folder)
        store.create_dir(staged)
        finished = {m.name for m in messages if m}
        for file in store.get_file_info(fs.FileSelector(staged)):
            if file.base_name not in finished:
                store.delete_file(file.path)
        store.move(staged, folder)

    def abort(self, messages: list[Part | None]) -> None:
        store, staged = fs.FileSystem.from_uri(self.staged)
        if store.get_file_info(staged).type != fs.FileType.NotFound:
            store.delete_dir(staged)
