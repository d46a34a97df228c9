"""Run streaming queries that resume from a checkpoint with exactly-once output.

Order-independent aggregations use Spark's state store. Operators that depend on per-key ordering can't,
because the state store sends all rows for a key to a single task, unsorted. They instead run as batch
operators on each micro-batch, which lets them split a hot key, and keep their state in tables alongside
the checkpoint. These tables are versioned by batch, so a retried batch reads the same state.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import timedelta
from typing import Any, Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from milepost.functions.clock import format_interval
from milepost.functions.columns import ColumnOrName, union_all
from milepost.session import FAST_ARROW_SETTINGS, default_settings, is_local_mode
from milepost.sinks.tables import (
    AppendTable,
    KeyedTable,
    TextLog,
    ValueLog,
    read_output,
)
from milepost.sources.feeds import ARRIVAL_COLUMN
from milepost.storage import SharedPath, create_scratch_folder

# Subdirectories of a job's output directory for its main table and its text output.
ROWS = "rows"
LINES = "lines"

_STREAM_SETTINGS = {
    **FAST_ARROW_SETTINGS,
    # Keep state on disk in RocksDB, and upload only each batch's changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Without this, a small cached batch is written as one tiny file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Spark 4.1 can fail with "key not found" when it infers filters for a union that uses a batch twice.
    "spark.sql.constraintPropagation.enabled": "false",
}

# On `file:` paths, Spark's default rename implementation spawns several processes per file, and Hadoop
# already writes a checksum alongside each file.
_FILE_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


class StreamJob:
    """The output directory and checkpoint location of a streaming query.

    Without an `interval`, the query processes all available input and then stops. With one, it triggers
    at that interval until stopped. In both cases, a restart resumes from the checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        interval: timedelta | None = None,
    ):
        self.spark = spark
        self.output = SharedPath(spark, output)
        self.checkpoint = SharedPath(spark, checkpoint)
        self.interval = interval

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create a job whose directories are deleted when the application exits."""
        scratch_dir = create_scratch_folder(spark)
        return cls(
            spark, (scratch_dir / "output").uri, (scratch_dir / "checkpoint").uri
        )

    def result(self, table_name: str = ROWS) -> DataFrame:
        """Read the current contents of one of the job's output tables."""
        return read_output(self.spark, (self.output / table_name).uri)

    def append(self, stream_df: DataFrame) -> StreamingQuery:
        """Append a stream to the main table."""
        return self.start(
            stream_df.writeStream.format("parquet").option(
                "path", (self.output / ROWS).uri
            )
        )

    def upsert(self, aggregated_df: DataFrame, keys: Sequence[str]) -> StreamingQuery:
        """Upsert a streaming aggregation into the main table, writing only changed rows."""
        return self.each_batch(
            aggregated_df, lambda batch: batch.upsert(batch.rows, keys), "update"
        )

    def each_batch(
        self,
        stream_df: DataFrame,
        handler: Callable[[MicroBatch], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `handler` on each micro-batch. A batch is committed once all its writes complete."""

        def run_batch(rows: DataFrame, number: int) -> None:
            with MicroBatch(self, rows, number) as batch:
                handler(batch)

        return self.start(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(run_batch)
        )

    def in_order(
        self,
        stream_df: DataFrame,
        handler: Callable[[MicroBatch], None],
        by: str = ARRIVAL_COLUMN,
    ) -> StreamingQuery:
        """Like `each_batch`, for jobs that require batches to be ordered by the integer column `by`.

        An out-of-order batch fails the job before any of its output is written.
        """

        def validate_and_process(batch: MicroBatch) -> None:
            if batch.number == 0:
                batch.meanwhile(lambda: batch.advance(batch.rows, by))
            else:
                batch.advance(batch.rows, by)
            handler(batch)

        return self.each_batch(stream_df, validate_and_process)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        if self.output.names() and not self.checkpoint.names():
            # Batch IDs would restart at 0, so new batches would be mistaken for retries of those already written.
            raise ValueError(
                f"{self.output.uri} already holds output, but {self.checkpoint.uri} is empty"
            )
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=format_interval(self.interval))
        settings = dict(_STREAM_SETTINGS)
        if self.checkpoint.qualified().startswith("file:"):
            settings |= _FILE_CHECKPOINT_SETTINGS
        if is_local_mode(self.spark):
            # The state store has one database per shuffle partition, and Spark never coalesces small ones.
            settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with default_settings(self.spark, settings):
            return writer.option("checkpointLocation", self.checkpoint.uri).start()


class MicroBatch:
    """The context of one micro-batch: its `rows` and the job's `output` and `state` directories."""

    def __init__(self, job: StreamJob, rows: DataFrame, number: int):
        self.rows = rows
        self.number = number
        self.output = SharedPath(rows.sparkSession, job.output.uri)
        self.state = SharedPath(rows.sparkSession, job.checkpoint.uri) / "tables"
        self._cached: list[DataFrame] = []
        self._writers = ThreadPoolExecutor()
        self._writes: list[Future] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._writers.shutdown()
        for cached_df in self._cached:
            cached_df.unpersist()
        for future in self._writes:
            future.result()

    def meanwhile(self, write_fn: Callable[[], None]) -> None:
        """Run a write in a background thread. If the write fails, the batch fails."""
        self._writes.append(
            self._writers.submit(
                inheritable_thread_target(self.rows.sparkSession)(write_fn)
            )
        )

    def cache(self, rows: DataFrame) -> DataFrame:
        """Cache `rows` for reuse until the batch ends."""
        self._cached.append(rows.persist())
        return rows

    def measured(self, rows: DataFrame) -> DataFrame:
        """Eagerly cache `rows`, so Spark has size statistics and can broadcast the DataFrame if it is small."""
        self.cache(rows).count()
        return rows

    def append(self, rows: DataFrame, table_name: str = ROWS) -> None:
        AppendTable(self.output / table_name).append(rows, self.number)

    def append_with_lines(self, rows: DataFrame, line_col: ColumnOrName) -> None:
        """Append `rows` to the main table, and write one line of text per row to the `LINES` directory."""
        self.append(rows)
        written_df = AppendTable(self.output / ROWS).read_batch(self.number)
        TextLog(self.output / LINES).append(written_df.select(line_col), self.number)

    def append_routed(
        self, rows: DataFrame, route_col: str, table_names: Sequence[str]
    ) -> None:
        """Append each row to the output table named by its `route_col` value."""
        tables = {name: AppendTable(self.output / name) for name in table_names}
        AppendTable.append_routed(rows, route_col, tables, self.number)

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        KeyedTable(self.output / ROWS, keys).upsert(rows, self.number)

    def carry(self, state_name: str, rows: DataFrame) -> None:
        """Save `rows` as state for the next batch."""
        self.meanwhile(
            lambda: KeyedTable(self.state / state_name, []).replace(rows, self.number)
        )

    def with_carried(self, state_name: str, rows: DataFrame) -> DataFrame:
        """Union `rows` with the state saved by the previous batch."""
        if self.number == 0:
            return rows
        return union_all(
            rows, KeyedTable(self.state / state_name, []).read(before=self.number)
        )

    def advance(self, rows: DataFrame, position_col: str) -> int | None:
        """Advance the high-water mark of `position_col` and return the previous one. Raise if any row is below it."""
        batch_min, batch_max = rows.agg(
            F.min(position_col), F.max(position_col)
        ).first()
        high_water_mark = self.recall("position")
        if (
            batch_min is not None
            and high_water_mark is not None
            and batch_min < high_water_mark
        ):
            raise ValueError(
                f"the input goes back from {high_water_mark} to {batch_min}; files must land in order"
            )
        self.remember("position", high_water_mark if batch_max is None else batch_max)
        return high_water_mark

    def remember(self, state_name: str, value: Any) -> None:
        """Save a small JSON-serializable value as state for the next batch."""
        ValueLog(self.state / state_name).write(value, self.number)

    def recall(self, state_name: str, default: Any = None) -> Any:
        return ValueLog(self.state / state_name).read(self.number, default)
