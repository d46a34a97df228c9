"""File system utilities for storage shared by all cluster nodes."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from milepost.session import is_local_mode

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@dataclass(frozen=True)
class SharedPath:
    """A file or directory on any file system accessible to Spark."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def qualified(self) -> str:
        """Return the absolute path with its scheme, so it can be resolved without Spark's defaults."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it doesn't exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return [status.getPath().getName() for status in file_system.listStatus(path)]

    def make_folder(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def rename(self, target: SharedPath) -> None:
        """Atomically rename this file or directory to `target`, which must not exist yet."""
        file_system, path = self._resolve()
        _, target_path = target._resolve()
        file_system.mkdirs(target_path.getParent())
        if file_system.exists(target_path) or not file_system.rename(path, target_path):
            raise OSError(f"could not rename {self.uri} to {target.uri}")

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to this file, which must not exist yet."""
        file_system, path = self._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnPath(SharedPath):
    """A path created by the current run. Only these paths can be deleted."""

    def remove(self) -> None:
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def remove_at_exit(self) -> None:
        file_system, path = self._resolve()
        file_system.deleteOnExit(path)


def open_in_task(qualified_uri: str) -> tuple[FileSystem, str]:
    """Resolve a `SharedPath.qualified` URI to a PyArrow file system and path for Python workers, which have no JVM."""
    return FileSystem.from_uri(
        quote(qualified_uri.replace("s3a://", "s3://", 1), safe=":/@")
    )


def shared_folder(spark: SparkSession) -> SharedPath:
    """Return the directory for intermediate results, configured in `spark.checkpoint.dir`.

    It may be left unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="milepost-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return SharedPath(spark, checkpoint_dir)


def create_scratch_folder(spark: SparkSession) -> SharedPath:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    scratch_dir = OwnPath(
        spark, (shared_folder(spark) / f"milepost-{uuid.uuid4().hex}").uri
    )
    scratch_dir.make_folder()
    scratch_dir.remove_at_exit()
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage, so the result is computed once and survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()
