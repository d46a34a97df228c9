"""Receivers for the concurrent sink that persist rows to shared storage or an object store.

They write through Arrow file systems, so directories must be absolute paths with a URI scheme.
"""

import hashlib
import json
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cache
from itertools import islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, format_string, from_json, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milepost.sinks.concurrent import Processor
from milepost.storage import open_in_task

_JOURNAL_ROWS_PER_WRITE = 10_000
_PREFIX_DIGITS = 2
_OBJECTS_PER_BATCH = 1000


@dataclass(frozen=True)
class Journal:
    """Records every row it receives, in one Parquet file per task.

    A retried task overwrites its own file. A batch replayed after a restart adds new files, so the journal
    shows duplicate deliveries.
    """

    folder: str
    schema: StructType
    _writer_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    @contextmanager
    def open(self, task_context: TaskContext) -> Iterator[Processor]:
        file_system, folder = _open_folder(self.folder)
        arrow_schema = to_arrow_schema(self.schema)
        staging_path = f"{folder}/_draft-{uuid.uuid4().hex}"
        writer = pq.ParquetWriter(staging_path, arrow_schema, filesystem=file_system)
        buffer: list[dict] = []
        lock = threading.Lock()

        def flush_buffer() -> None:
            if buffer:
                writer.write_table(pa.Table.from_pylist(buffer, arrow_schema))
                buffer.clear()

        def append_row(row: Row) -> None:
            with lock:
                buffer.append(row.asDict())
                if len(buffer) >= _JOURNAL_ROWS_PER_WRITE:
                    flush_buffer()

        succeeded = False
        try:
            yield append_row
            succeeded = True
        finally:
            flush_buffer()
            writer.close()
            target_path = f"{folder}/{self._writer_id}-{task_context.stageId()}-{task_context.partitionId()}.parquet"
            # An attempt that fails late must not overwrite the complete output of a later attempt.
            if succeeded or not file_system.get_file_info(target_path).is_file:
                file_system.move(staging_path, target_path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.folder)


@dataclass(frozen=True)
class DocumentStore:
    """A key-value store with one JSON object per key, for serving point lookups.

    Writing a row overwrites the object for its key, so redelivery is idempotent. Supported values are numbers,
    strings and booleans.
    """

    folder: str
    keys: Sequence[str]

    @contextmanager
    def open(self, task_context: TaskContext) -> Iterator[Processor]:
        file_system, folder = _open_folder(self.folder)

        @cache
        def ensure_prefix_dir(prefix: str) -> str:
            file_system.create_dir(f"{folder}/{prefix}")
            return f"{folder}/{prefix}"

        def put_row(row: Row) -> None:
            prefix, name = _object_name([row[key] for key in self.keys])
            staging_path = f"{ensure_prefix_dir(prefix)}/_draft-{uuid.uuid4().hex}"
            with file_system.open_output_stream(staging_path) as stream:
                stream.write(json.dumps(row.asDict()).encode())
            file_system.move(staging_path, f"{ensure_prefix_dir(prefix)}/{name}")

        yield put_row

    def get(self, *key: object) -> dict | None:
        """Look up a row by key without using Spark. Return None if the key is not found."""
        file_system, folder = _open_folder(self.folder)
        try:
            return json.loads(
                _read_object(file_system, "/".join([folder, *_object_name(key)]))
            )
        except FileNotFoundError:
            return None

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Read all rows. Each task lists and fetches its own prefixes, so no process lists the whole store."""

        def fetch_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, folder = _open_folder(self.folder)
            for prefix in (
                prefix for batch in batches for prefix in batch["prefix"].to_pylist()
            ):
                entries = file_system.get_file_info(
                    FileSelector(f"{folder}/{prefix}", allow_not_found=True)
                )
                documents = (
                    _read_object(file_system, entry.path)
                    for entry in entries
                    if entry.extension == "json"
                )
                while chunk := list(islice(documents, _OBJECTS_PER_BATCH)):
                    yield pa.record_batch({"text": pa.array(chunk, pa.string())})

        prefixes = spark.range(16**_PREFIX_DIGITS).select(
            format_string(f"%0{_PREFIX_DIGITS}x", "id").alias("prefix")
        )
        document_col = from_json("text", schema, {"mode": "FAILFAST"})
        return prefixes.mapInArrow(fetch_documents, "text string").select(
            inline(array(document_col))
        )


def _object_name(key: Sequence[object]) -> tuple[str, str]:
    """Return the hash prefix and object name for a key."""
    digest = hashlib.sha256(json.dumps(list(key)).encode()).hexdigest()
    return digest[:_PREFIX_DIGITS], f"{digest[_PREFIX_DIGITS:]}.json"


def _read_object(file_system: FileSystem, path: str) -> str:
    with file_system.open_input_stream(path) as stream:
        return stream.read().decode()


def _open_folder(uri: str) -> tuple[FileSystem, str]:
    file_system, folder = open_in_task(uri)
    file_system.create_dir(folder)
    return file_system, folder
