"""User functions that hold a task-scoped resource, such as a lookup table or a connection."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BatchFunction = Callable[[pa.RecordBatch], pa.RecordBatch]


def map_with_resource(
    df: DataFrame,
    open_function: Callable[[TaskContext], AbstractContextManager[BatchFunction]],
    schema: StructType | str,
) -> DataFrame:
    """Map Arrow batches with a function that is initialized once per task.

    `open_function` takes the `TaskContext` and returns a context manager that yields the batch function.
    The context is entered before the task's first row and exited when the task ends, even on failure.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open_function(TaskContext.get()) as process_batch:
            for batch in batches:
                yield process_batch(batch)

    return df.mapInArrow(map_partition, schema)
