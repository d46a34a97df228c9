"""A sink that sends records to a slow receiver using worker threads and a bounded queue."""

import queue
import threading
from collections.abc import Callable, Iterable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from typing import Any, Self

from pyspark import TaskContext
from pyspark.sql import DataFrame

from milepost.session import repartition_small_input

Processor = Callable[[Any], None]
ProcessorFactory = Callable[[TaskContext], AbstractContextManager[Processor]]

DEFAULT_WORKERS = 10
DEFAULT_QUEUE_SIZE = 500


@dataclass(frozen=True)
class ConcurrentSink:
    """Sends every row to a processor, with no ordering guarantee. Each Spark task runs one sink instance.

    An instance opens one processor, shared by its `workers` threads, and applies backpressure once `queue_size`
    rows are queued. `write` blocks until every row has been processed, so a stream cannot commit progress
    early, and it fails if the processor raises. Delivery is at-least-once: rows from a failed task or batch
    are redelivered.
    """

    open_processor: ProcessorFactory
    workers: int = DEFAULT_WORKERS
    queue_size: int = DEFAULT_QUEUE_SIZE

    def __post_init__(self) -> None:
        if self.workers < 1 or self.queue_size < 1:
            raise ValueError(
                "a sink needs at least one worker and one place in its queue"
            )

    @classmethod
    def calling(cls, process: Processor, **limits: int) -> Self:
        """Create a sink from a processor that needs no setup or teardown."""
        return cls(lambda task_context: nullcontext(process), **limits)

    def write(self, df: DataFrame) -> None:
        repartition_small_input(df).foreachPartition(self._write_partition)

    def _write_partition(self, rows: Iterable[Any]) -> None:
        with self.open_processor(TaskContext.get()) as process:
            process_concurrently(rows, process, self.workers, self.queue_size)


def process_concurrently(
    records: Iterable[Any], process: Processor, workers: int, queue_size: int
) -> None:
    """Process all non-None records on `workers` threads. Stop at the first error and re-raise it."""
    work_queue: queue.Queue = queue.Queue(queue_size)
    errors: list[BaseException] = []

    def run_worker() -> None:
        # Keep draining the queue after an error so the producer never blocks indefinitely.
        while (record := work_queue.get()) is not None:
            if not errors:
                try:
                    process(record)
                except BaseException as error:
                    errors.append(error)

    threads = [
        threading.Thread(target=run_worker, name=f"sink-worker-{n}", daemon=True)
        for n in range(workers)
    ]
    for thread in threads:
        thread.start()
    try:
        for record in records:
            if errors:
                break
            if record is not None:
                work_queue.put(record)
    finally:
        for _ in threads:
            work_queue.put(None)
        for thread in threads:
            thread.join()
    if errors:
        raise errors[0]
