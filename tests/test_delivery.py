"""Tests for the concurrent sink, its receivers, and the resource lifecycle of user functions."""

import threading
import time
from collections import Counter
from contextlib import contextmanager

import pytest
from pyspark.errors import PythonException, StreamingQueryException

from milepost.operators.lifecycle import map_with_resource
from milepost.plans.messages.delivery import MESSAGE_SCHEMA, start_delivery
from milepost.sinks.concurrent import ConcurrentSink, process_concurrently
from milepost.sinks.receivers import DocumentStore, Journal
from milepost.sources.feeds import OUTBOX
from milepost.streaming.job import StreamJob
from tests.odd_tables import write_rows

TIMEOUT_SECONDS = 30


def live_workers() -> list[threading.Thread]:
    return [
        thread
        for thread in threading.enumerate()
        if thread.name.startswith("sink-worker")
    ]


def test_processes_all_non_null_records_before_returning():
    processed = []
    process_concurrently(
        [None, "", 0, *range(1, 2000), None], processed.append, workers=10, queue_size=5
    )
    assert Counter(processed) == Counter(["", *range(2000)])
    assert live_workers() == []


def test_applies_backpressure_when_workers_are_busy_and_queue_is_full():
    consumed = []
    started = []
    receiver_ready = threading.Event()

    def generate_records():
        for i in range(1000):
            consumed.append(i)
            yield i

    def process(record):
        started.append(record)
        receiver_ready.wait(TIMEOUT_SECONDS)

    sink_thread = threading.Thread(
        target=process_concurrently, args=(generate_records(), process, 10, 500)
    )
    sink_thread.start()
    deadline = time.monotonic() + TIMEOUT_SECONDS
    while len(consumed) < 511 and time.monotonic() < deadline:
        time.sleep(0.01)
    time.sleep(0.2)
    # 10 records are in flight, 500 are queued, and the producer is blocked enqueuing one more.
    counts_while_blocked = (len(started), len(consumed))
    receiver_ready.set()
    sink_thread.join(TIMEOUT_SECONDS)
    assert counts_while_blocked == (10, 511)
    assert len(started) == 1000


def test_processor_error_aborts_processing_and_stops_workers():
    with pytest.raises(ZeroDivisionError):
        process_concurrently(
            range(10**12), lambda record: 1 / (record - 50), workers=3, queue_size=1
        )
    assert live_workers() == []


def test_input_error_stops_workers():
    with pytest.raises(ZeroDivisionError):
        process_concurrently(
            (1 / divisor for divisor in (2, 1, 0)), print, workers=3, queue_size=1
        )
    assert live_workers() == []


def test_restart_redelivers_only_failed_batch(spark, tmp_path):
    job = StreamJob.scratch(spark)
    journal = Journal((tmp_path / "journal").as_uri(), MESSAGE_SCHEMA)

    def deliver(sink: ConcurrentSink) -> None:
        start_delivery(
            job, OUTBOX.watch(spark, str(tmp_path / "outbox")), sink
        ).awaitTermination()

    @contextmanager
    def open_failing_receiver(task):
        def process_or_fail(message) -> None:
            if message.message_id >= 150:
                raise ConnectionError("the receiver is down")
            process(message)

        with journal.open(task) as process:
            yield process_or_fail

    failing_sink = ConcurrentSink(open_failing_receiver)
    write_rows(
        tmp_path / "outbox/first.parquet", OUTBOX, [(i, 0, "text") for i in range(100)]
    )
    deliver(failing_sink)
    write_rows(
        tmp_path / "outbox/second.parquet",
        OUTBOX,
        [(i, 1, "text") for i in range(100, 200)],
    )
    with pytest.raises(StreamingQueryException, match="receiver is down"):
        deliver(failing_sink)
    assert (job.checkpoint / "commits").names() == ["0"]

    deliver(ConcurrentSink(journal.open))
    delivery_counts = Counter(row.message_id for row in journal.read(spark).collect())
    assert delivery_counts.keys() == set(range(200))
    assert all(delivery_counts[message_id] == 1 for message_id in range(100))


def test_document_store_upserts_by_key(spark, tmp_path):
    store = DocumentStore(tmp_path.as_uri(), ["name"])
    for rows in ([("../a", 1), ("", 2)], [("../a", None)]):
        ConcurrentSink(store.open).write(
            spark.createDataFrame(rows, "name string, amount int")
        )
    assert store.get("../a") == {"name": "../a", "amount": None}
    assert store.get("") == {"name": "", "amount": 2}
    assert store.get("b") is None


@pytest.mark.parametrize("fails", [False, True])
def test_resource_is_opened_once_per_task_and_always_closed(spark, tmp_path, fails):
    @contextmanager
    def open_logging_resource(task):
        with open(tmp_path / f"task-{task.partitionId()}", "a") as log:

            def process_batch(batch):
                log.write("batch ")
                if fails:
                    raise OSError("made to fail")
                return batch

            log.write("open ")
            try:
                yield process_batch
            finally:
                log.write("close")

    num_tasks = 1 if fails else 2
    mapped_df = map_with_resource(
        spark.range(0, 15_000 * num_tasks, 1, num_tasks),
        open_logging_resource,
        "id long",
    )
    if fails:
        with pytest.raises(PythonException, match="made to fail"):
            mapped_df.count()
    else:
        assert mapped_df.count() == 30_000
    expected = "open batch close" if fails else "open batch batch close"
    assert [(tmp_path / f"task-{i}").read_text() for i in range(num_tasks)] == [
        expected
    ] * num_tasks
