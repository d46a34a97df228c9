"""Parquet tables with exactly-once micro-batch writes.

Each batch is written to a hidden staging directory and committed by rename, so readers see all of it or none.
If Spark replays an already committed batch after a failure, the duplicate is discarded. Like Spark's own
checkpoints, this requires a file system with atomic renames.
"""

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import LongType, StructField, StructType

from milepost.functions.columns import join_on_keys, union_all
from milepost.storage import OwnPath, SharedPath

# A keyed table is compacted into a single snapshot when it would otherwise exceed this many parts.
DEFAULT_MAX_PARTS = 10

_METADATA_FILE = "_table.json"
_NOTE_FILE = "_note.json"
_SUPERSEDED = "_superseded"
_BATCH = "micro_batch"
_SNAPSHOT = "snapshot"
_PART_NAME_PATTERN = re.compile(rf"({_BATCH}|{_SNAPSHOT})=(-?\d+)")

# A page is the smallest unit that predicate pushdown can skip, so sorted tables use small pages.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}

# Parts written by this run, which it may delete once superseded. Keyed by table URI and batch ID.
_owned_parts: dict[str, dict[int, OwnPath]] = defaultdict(dict)

ScanFilter = Callable[[DataFrame], DataFrame]


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the current contents of a table written by one of this library's jobs."""
    folder = SharedPath(spark, path)
    if not (folder / _METADATA_FILE).exists():
        return spark.read.parquet(path)
    metadata = json.loads((folder / _METADATA_FILE).read_text())
    table_classes = {
        table_cls.__name__: table_cls
        for table_cls in (AppendTable, KeyedTable, PlainTable)
    }
    return table_classes[metadata["kind"]](folder, **metadata["layout"]).read()


class _Parts:
    """A directory with one part per batch. A snapshot part supersedes all earlier parts."""

    def __init__(self, folder: SharedPath):
        self.folder = folder

    def parts(self, before: int | None = None) -> dict[int, str]:
        """Return the active part names by batch ID, optionally as of just before batch `before`."""
        matches = filter(None, map(_PART_NAME_PATTERN.fullmatch, self.folder.names()))
        parts = {}
        for batch_id, part_type, name in sorted(
            (int(match[2]), match[1], match[0]) for match in matches
        ):
            if before is not None and batch_id >= before:
                break
            if part_type == _SNAPSHOT:
                parts.clear()
            parts[batch_id] = name
        return parts

    def _draft(self) -> OwnPath:
        return OwnPath(
            self.folder.spark, (self.folder / f"_draft-{uuid.uuid4().hex}").uri
        )

    def _publish(
        self, name: str, write: Callable[[SharedPath], None]
    ) -> OwnPath | None:
        """Write to a staging path and rename it to `name`, unless the target already exists."""
        staging_path = self._draft()
        target_path = self.folder / name
        try:
            write(staging_path)
            if target_path.exists():
                return None
            staging_path.rename(target_path)
            return OwnPath(target_path.spark, target_path.uri)
        finally:
            staging_path.remove()

    def _publish_version(
        self, part_type: str, batch_id: int, write: Callable[[SharedPath], None]
    ) -> None:
        """Commit a part and delete this run's superseded parts, retaining any needed to replay the batch."""
        owned_parts = _owned_parts[self.folder.uri]
        if part := self._publish(f"{part_type}={batch_id}", write):
            owned_parts[batch_id] = part
        min_retained_id = min(self.parts(before=batch_id), default=batch_id)
        for superseded_id in [
            owned_id for owned_id in owned_parts if owned_id < min_retained_id
        ]:
            owned_parts.pop(superseded_id).remove()


class _Table(_Parts):
    """Parquet parts plus a metadata file that makes the table readable even when it is empty."""

    def __init__(self, folder: SharedPath, **layout: list[str]):
        super().__init__(folder)
        self._layout = layout

    def declare(self, schema: StructType) -> None:
        """Create an empty table, or validate the existing table's type and schema. Also called on every write."""
        if not (self.folder / _METADATA_FILE).exists():
            metadata = {
                "kind": type(self).__name__,
                "layout": self._layout,
                "schema": schema.jsonValue(),
            }
            self._publish(
                _METADATA_FILE,
                lambda staging_path: staging_path.write_text(json.dumps(metadata)),
            )
            return
        if self._description()["kind"] != type(self).__name__:
            raise ValueError(f"{self.folder.uri} holds a table of another kind")
        stored_schema = self._schema()
        if {field.simpleString() for field in schema} != {
            field.simpleString() for field in stored_schema
        }:
            raise ValueError(
                f"{self.folder.uri} holds {stored_schema.simpleString()}, not {schema.simpleString()}"
            )

    def _description(self) -> dict:
        return json.loads((self.folder / _METADATA_FILE).read_text())

    def _schema(self) -> StructType:
        return StructType.fromJson(self._description()["schema"])

    def _scan(
        self, part_names: Collection[str], *partition_fields: StructField
    ) -> DataFrame:
        """Read parts of a single type. `partition_fields` are extra columns derived from the parts' paths."""
        schema = StructType([*self._schema(), *partition_fields])
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.uri
        )
        return reader.parquet(
            *((self.folder / name).uri for name in part_names)
        ).select(*schema.names)


class AppendTable(_Table):
    """An append-only table. Any Parquet reader sees it as a table partitioned by `micro_batch`.

    Setting `sort_by` enables data skipping for filters on that column.
    """

    def __init__(
        self,
        folder: SharedPath,
        partition_by: Sequence[str] = (),
        sort_by: str | None = None,
    ):
        super().__init__(folder, partition_by=list(partition_by))
        self.partition_by = partition_by
        self.sort_by = sort_by

    def append(self, df: DataFrame, batch_id: int) -> None:
        self.declare(df.schema)
        writer = _sorted_writer(df, self.partition_by, self.sort_by)
        self._publish(
            f"{_BATCH}={batch_id}",
            lambda staging_path: writer.parquet(staging_path.uri),
        )

    def read(self, before: int | None = None) -> DataFrame:
        return self._scan(self.parts(before).values())

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._scan([f"{_BATCH}={batch_id}"])

    @staticmethod
    def append_routed(
        df: DataFrame,
        route_col: str,
        tables: Mapping[str, "AppendTable"],
        batch_id: int,
    ) -> None:
        """Append each row to the table named in its `route_col` column, in a single pass over the data."""
        staging_path = next(iter(tables.values()))._draft()
        try:
            df.write.partitionBy(route_col).parquet(staging_path.uri)
            partition_dirs = {
                name
                for name in staging_path.names()
                if name.startswith(f"{route_col}=")
            }
            if unknown_routes := partition_dirs - {
                f"{route_col}={name}" for name in tables
            }:
                raise ValueError(
                    f"there is no table for the rows with {', '.join(sorted(unknown_routes))}"
                )
            for name, table in tables.items():
                table.declare(df.drop(route_col).schema)
                if f"{route_col}={name}" in partition_dirs:
                    table._publish(
                        f"{_BATCH}={batch_id}",
                        (staging_path / f"{route_col}={name}").rename,
                    )
        finally:
            staging_path.remove()


class KeyedTable(_Table):
    """A merge-on-read table. Each batch writes only changed rows, and reads return the latest row per key.

    If the table grows along a column, such as the hour, pass that column as `sort_by`. This enables data
    skipping for filters on it and disables compaction, since few rows of such a table ever change.
    """

    def __init__(
        self,
        folder: SharedPath,
        keys: Sequence[str],
        max_parts: int = DEFAULT_MAX_PARTS,
        sort_by: str | None = None,
    ):
        super().__init__(folder, keys=list(keys))
        self.keys = keys
        self.max_parts = max_parts
        self.sort_by = sort_by

    def upsert(self, updates_df: DataFrame, batch_id: int, note: Any = None) -> None:
        """Upsert rows. `updates_df` must have at most one row per key, and batch IDs must be increasing.

        `note` is optional commit metadata: a small JSON value committed atomically with the rows.
        """
        previous_parts = {} if self.sort_by else self.parts(before=batch_id)
        if len(previous_parts) >= self.max_parts:
            versions_df = union_all(
                self._versions(previous_parts),
                updates_df.withColumn(_BATCH, lit(batch_id)),
            )
            self._write(_SNAPSHOT, self._newest(versions_df), batch_id, note)
        else:
            self._write(_BATCH, updates_df, batch_id, note)

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the table's contents with `df`."""
        self._write(_SNAPSHOT, df, batch_id)

    def last_note(self) -> Any:
        """Return the `note` committed with the latest batch, or None for an empty table."""
        parts = self.parts()
        return (
            json.loads((self.folder / parts[max(parts)] / _NOTE_FILE).read_text())
            if parts
            else None
        )

    def _write(
        self, part_type: str, df: DataFrame, batch_id: int, note: Any = None
    ) -> None:
        def write_part(staging_path: SharedPath) -> None:
            _sorted_writer(df, sort_by=self.sort_by).parquet(staging_path.uri)
            if note is not None:
                (staging_path / _NOTE_FILE).write_text(json.dumps(note))

        self.declare(df.schema)
        self._publish_version(part_type, batch_id, write_part)

    def read(
        self, before: int | None = None, narrow: ScanFilter | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally as of just before batch `before`.

        `narrow` filters rows before deduplication to reduce the shuffle. It must reference only columns
        that are immutable for a given key.
        """
        parts = self.parts(before)
        versions_df = self._versions(parts)
        if narrow is not None:
            versions_df = narrow(versions_df).select(*versions_df.columns)
        return self._newest(versions_df) if len(parts) > 1 else versions_df.drop(_BATCH)

    def look_up(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows whose keys appear in `lookup_df`."""
        keys_df = lookup_df.select(*self.keys)
        return self.read(
            before, lambda df: join_on_keys(df, keys_df, self.keys, "left_semi")
        )

    def _versions(self, parts: Mapping[int, str]) -> DataFrame:
        """Return every row version in `parts`, with the ID of the batch that wrote it."""
        delta_parts = [name for name in parts.values() if name.startswith(_BATCH)]
        snapshot_parts = {
            batch_id: name
            for batch_id, name in parts.items()
            if name.startswith(_SNAPSHOT)
        }
        scans = [
            self._scan([name]).withColumn(_BATCH, lit(batch_id))
            for batch_id, name in snapshot_parts.items()
        ]
        if delta_parts or not scans:
            scans.append(self._scan(delta_parts, StructField(_BATCH, LongType())))
        return union_all(*scans)

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        columns = versions_df.drop(_BATCH).columns
        latest_exprs = (
            max_by(name, _BATCH).alias(name)
            for name in columns
            if name not in self.keys
        )
        return versions_df.groupBy(*self.keys).agg(*latest_exprs).select(*columns)


class PlainTable(_Table):
    """A standard Parquet table with optional Hive-style partitioning, fully overwritten on each run.

    New files are fully written before they replace the old ones, which are archived in the hidden
    `_superseded` directory. If a run fails during the swap, the next run repairs the table.
    """

    def __init__(self, folder: SharedPath, partition_by: Sequence[str] = ()):
        super().__init__(folder, partition_by=list(partition_by))
        self.partition_by = partition_by

    def replace(self, df: DataFrame) -> None:
        if (
            _list_visible_names(self.folder)
            and not (self.folder / _METADATA_FILE).exists()
        ):
            raise ValueError(
                f"{self.folder.uri} holds files that aren't a table of this job"
            )
        self.declare(df.schema)
        staging_path = self._draft()
        try:
            # Rebalance to coalesce small partitions into few files and split large ones across tasks.
            _sorted_writer(
                df.hint("rebalance", *self.partition_by), self.partition_by
            ).parquet(staging_path.uri)
            archive_path = (
                self.folder / _SUPERSEDED / f"{datetime.now(UTC):%Y%m%d-%H%M%S-%f}"
            )
            for source, target in (
                (self.folder, archive_path),
                (staging_path, self.folder),
            ):
                for name in _list_visible_names(source):
                    (source / name).rename(target / name)
        finally:
            staging_path.remove()

    def read(self) -> DataFrame:
        return self._scan(_list_visible_names(self.folder))


class TextLog(_Parts):
    """An append-only log of text lines."""

    def append(self, lines: DataFrame, batch_id: int) -> None:
        self._publish(
            f"{_BATCH}={batch_id}",
            lambda staging_path: lines.write.text(staging_path.uri),
        )


class ValueLog(_Parts):
    """A small, versioned JSON value that carries state between batches."""

    def write(self, value: Any, batch_id: int) -> None:
        self._publish_version(
            _SNAPSHOT,
            batch_id,
            lambda staging_path: staging_path.write_text(json.dumps(value)),
        )

    def read(self, before: int, default: Any = None) -> Any:
        part_names = self.parts(before).values()
        return next(
            (json.loads((self.folder / name).read_text()) for name in part_names),
            default,
        )


def _sorted_writer(
    df: DataFrame, partition_by: Sequence[str] = (), sort_by: str | None = None
) -> DataFrameWriter:
    if sort_by is None:
        return df.write.partitionBy(*partition_by)
    return (
        df.sortWithinPartitions(*partition_by, sort_by)
        .write.partitionBy(*partition_by)
        .options(**_SMALL_PAGE_OPTIONS)
    )


def _list_visible_names(folder: SharedPath) -> list[str]:
    return [name for name in folder.names() if not name.startswith(("_", "."))]
