"""Run streaming jobs over landing folders, and reports over stored tables."""

import argparse
import inspect
import pkgutil
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from milepost.plans import get_reports
from milepost.plans.messages import delivery
from milepost.plans.orders import discounts, hourly, running, wall_clock
from milepost.plans.positions import status, tracks, visits
from milepost.plans.positions.speeds import start_bounded_speed_join, start_speed_join
from milepost.plans.telemetry import completeness, history, ingest, speeds, windows
from milepost.plans.trips import archive, places, selection
from milepost.plans.words import csv_files, streams
from milepost.session import build_session
from milepost.sinks.concurrent import (
    DEFAULT_QUEUE_SIZE,
    DEFAULT_WORKERS,
    ConcurrentSink,
)
from milepost.sinks.tables import PlainTable
from milepost.sources.feeds import (
    CAR_MARKS,
    CAR_POSITIONS,
    CAR_READINGS,
    GEO_AREAS,
    OUTBOX,
    REGULAR_ORDERS,
    TELEMETRY_FILES,
    TELEMETRY_LINES,
    TEXT_FILES,
    TEXT_LINES,
    TRIPS,
    VIP_ORDERS,
)
from milepost.storage import SharedPath
from milepost.streaming.backlog import backlog_steps
from milepost.streaming.job import StreamJob
from milepost.streaming.timers import stop_when_drained


def _start_delivery(
    job: StreamJob,
    messages: DataFrame,
    *,
    processor: str,
    workers: int = DEFAULT_WORKERS,
    queue_size: int = DEFAULT_QUEUE_SIZE,
) -> StreamingQuery:
    """Process messages concurrently with a function specified as `module:function`."""
    sink = ConcurrentSink.calling(
        pkgutil.resolve_name(processor), workers=workers, queue_size=queue_size
    )
    return delivery.start_delivery(job, messages, sink)


# Maps each job to its start function and input feeds. The function's keyword-only parameters become CLI options.
RESULT_READERS = {
    "running-word-count": (streams.start_running_word_count, TEXT_LINES),
    "file-word-count": (streams.start_file_word_count, TEXT_FILES),
    "word-count-table": (streams.start_word_count_table, TEXT_LINES),
    "hourly-word-counts": (streams.start_hourly_word_counts, TEXT_LINES),
    "frequent-words": (streams.start_frequent_words, TEXT_LINES),
    "discounts": (discounts.start_discounts, REGULAR_ORDERS, VIP_ORDERS),
    "running-spend": (running.start_running_spend, REGULAR_ORDERS),
    "top-prices": (running.start_top_prices, REGULAR_ORDERS),
    "top-price-table": (running.start_top_price_table, REGULAR_ORDERS, VIP_ORDERS),
    "product-store": (running.start_product_store, REGULAR_ORDERS),
    "hourly-revenue": (hourly.start_hourly_revenue, REGULAR_ORDERS, VIP_ORDERS),
    "hourly-customers": (hourly.start_hourly_customers, REGULAR_ORDERS, VIP_ORDERS),
    "hourly-mean-prices": (hourly.start_hourly_mean_prices, VIP_ORDERS),
    "closed-product-hours": (hourly.start_closed_product_hours, REGULAR_ORDERS),
    "closed-hours": (hourly.start_closed_hours, REGULAR_ORDERS, VIP_ORDERS),
    "stamped-orders": (wall_clock.start_stamping, VIP_ORDERS),
    "delayed-totals": (wall_clock.start_delayed_totals, VIP_ORDERS),
    "ingest-lines": (ingest.start_ingest, TELEMETRY_LINES),
    "ingest-files": (ingest.start_ingest, TELEMETRY_FILES),
    "route-readings": (ingest.start_routing, CAR_READINGS),
    "remove-resends": (ingest.start_resend_removal, CAR_READINGS),
    "top-speeds": (speeds.start_top_speeds, CAR_READINGS),
    "smoothed-speeds": (speeds.start_smoothed_speeds, CAR_READINGS),
    "running-smoothing": (speeds.start_running_smoothing, CAR_READINGS),
    "speed-statistics": (windows.start_speed_statistics, CAR_READINGS),
    "sliding-top-speeds": (windows.start_sliding_top_speeds, CAR_READINGS),
    "session-pieces": (windows.start_session_pieces, CAR_READINGS),
    "finished-sessions": (windows.start_finished_sessions, CAR_READINGS),
    "moving-mean-speeds": (windows.start_moving_mean_speeds, CAR_READINGS),
    "watermark-log": (completeness.start_watermark_log, CAR_READINGS),
    "silence-alerts": (completeness.start_silence_alerts, CAR_READINGS),
    "mark-flushes": (completeness.start_mark_flushes, CAR_READINGS, CAR_MARKS),
    "archive-fixes": (tracks.start_archive, CAR_POSITIONS),
    "route-late-fixes": (tracks.start_late_routing, CAR_POSITIONS),
    "reorder-fixes": (tracks.start_reordering, CAR_POSITIONS),
    "watch-fence": (tracks.start_fence_watch, CAR_POSITIONS),
    "thin-tracks": (tracks.start_thinning, CAR_POSITIONS),
    "merge-points": (tracks.start_point_stream, CAR_POSITIONS, TRIPS),
    "join-speeds": (start_speed_join, CAR_POSITIONS, CAR_READINGS),
    "join-speeds-bounded": (start_bounded_speed_join, CAR_POSITIONS, CAR_READINGS),
    "fleet-status": (status.start_fleet_status, CAR_POSITIONS, CAR_READINGS),
    "cleanse-trips": (selection.start_trip_cleansing, TRIPS),
    "popular-places": (places.start_popular_places, TRIPS),
    "deliver": (_start_delivery, OUTBOX),
}

# Functions that compute the final result from a job's output table, for jobs where late data can change any row.
ANSWERS = {
    "hourly-word-counts": streams.read_top_words,
    "session-pieces": windows.read_sessions,
    "watch-fence": tracks.read_crossings,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    options.run(SparkSession.getActiveSession() or build_session(), options)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="milepost", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    _add_stream_jobs(
        subparsers.add_parser(
            "stream", help="run a streaming job, resuming from its checkpoint"
        )
    )
    _add_batch_jobs(
        subparsers.add_parser("batch", help="run a job that maintains a table")
    )
    _add_reports(
        subparsers.add_parser("report", help="compute a report over stored tables")
    )
    return parser


def _add_stream_jobs(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (start_func, *feeds) in RESULT_READERS.items():
        command = _add_command(
            subparsers,
            name,
            start_func,
            *(feed.name for feed in feeds),
            "output",
            "checkpoint",
        )
        command.add_argument(
            "--every",
            type=_parse_seconds,
            metavar="SECONDS",
            help="keep looking for new input this often",
        )
        command.add_argument(
            "--max-batch-bytes",
            type=int,
            metavar="N",
            help="work off a backlog in batches of whole deliveries",
        )
        _add_keyword_options(command, start_func)
        command.set_defaults(
            run=_run_stream_job, start=start_func, feeds=feeds, answer=None
        )
        if read_result := ANSWERS.get(name):
            summary = inspect.getdoc(read_result).splitlines()[0]
            command.add_argument(
                "--answer",
                metavar="FOLDER",
                help=f"a table to replace after the run. {summary}",
            )
            command.set_defaults(read_answer=read_result)


def _add_keyword_options(command: argparse.ArgumentParser, func: Callable) -> None:
    """Add a CLI option for each keyword-only parameter of `func`."""
    for param in _keyword_only_params(func):
        is_duration = param.annotation in (timedelta, timedelta | None)
        is_required = param.default is param.empty
        command.add_argument(
            _to_flag(param.name),
            type=_parse_seconds if is_duration else param.annotation,
            metavar="SECONDS" if is_duration else None,
            required=is_required,
            default=param.default,
            help=None if is_required else f"default: {param.default}",
        )


def _call_with_options(func: Callable, options: argparse.Namespace, *args):
    """Call `func` with `args` and the options that match its keyword-only parameters."""
    names = [
        param.name for param in _keyword_only_params(func) if param.name in options
    ]
    return func(*args, **{name: getattr(options, name) for name in names})


def _run_stream_job(spark: SparkSession, options: argparse.Namespace) -> None:
    def run_query(job: StreamJob, inputs: Sequence[DataFrame]) -> bool:
        query = _call_with_options(options.start, options, job, *inputs)
        if job.interval is None and options.start is wall_clock.start_delayed_totals:
            stop_when_drained(query)
            return True
        return _wait_or_stop_on_signal(query)

    input_dirs = {feed: getattr(options, feed.name) for feed in options.feeds}
    one_shot_job = StreamJob(spark, options.output, options.checkpoint)
    steps = (
        []
        if options.max_batch_bytes is None
        else backlog_steps(one_shot_job, input_dirs, options.max_batch_bytes)
    )
    if all(run_query(one_shot_job, inputs) for inputs in steps):
        job = StreamJob(spark, options.output, options.checkpoint, options.every)
        run_query(
            job,
            [feed.watch(spark, input_dir) for feed, input_dir in input_dirs.items()],
        )
    if options.answer is not None:
        PlainTable(SharedPath(spark, options.answer)).replace(
            _call_with_options(options.read_answer, options, one_shot_job)
        )


def _wait_or_stop_on_signal(query: StreamingQuery) -> bool:
    """Await termination and return False if a signal stopped the query. An interrupted batch is rerun on restart."""
    stop_requested = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in signals
    }
    try:
        while not query.awaitTermination(1):
            if stop_requested.is_set():
                query.stop()
                break
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
    return not stop_requested.is_set()


def _add_batch_jobs(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    word_count_command = _add_command(
        subparsers, "count-csv-words", csv_files.count_csv_words, "input", "output"
    )
    _add_keyword_options(word_count_command, csv_files.count_csv_words)
    word_count_command.set_defaults(
        run=lambda spark, options: _call_with_options(
            csv_files.count_csv_words, options, spark, options.input, options.output
        )
    )
    visits_command = _add_command(
        subparsers, "area-visits", visits.write_visits, "fixes", "areas", "output"
    )
    _add_keyword_options(visits_command, visits.write_visits)
    visits_command.set_defaults(run=_write_visits)
    _add_command(
        subparsers,
        "merge-daily-summary",
        history.merge_daily_summary,
        "tables",
        "output",
    ).set_defaults(
        run=lambda spark, options: history.merge_daily_summary(
            CAR_READINGS.read(spark, options.tables), options.output
        )
    )
    _add_command(
        subparsers, "archive-trips", archive.archive_trips, "tables", "output"
    ).set_defaults(
        run=lambda spark, options: archive.archive_trips(
            TRIPS.read(spark, options.tables), options.output
        )
    )


def _write_visits(spark: SparkSession, options: argparse.Namespace) -> None:
    positions_df = spark.read.schema(CAR_POSITIONS.schema).parquet(options.fixes)
    areas_df = spark.read.schema(GEO_AREAS.schema).parquet(options.areas)
    _call_with_options(
        visits.write_visits, options, positions_df, areas_df, options.output
    )


def _add_reports(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for name, report in sorted(get_reports().items()):
        command = _add_command(subparsers, name, report, "tables")
        command.add_argument(
            "--output",
            metavar="FOLDER",
            help="a new folder for the rows; else a few are shown",
        )
        command.set_defaults(run=_run_report, report=report)


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    df = options.report(spark, options.tables)
    if options.output is None:
        df.show()
    else:
        df.write.parquet(options.output)


def _add_command(
    subparsers, name: str, func: Callable, *dir_options: str
) -> argparse.ArgumentParser:
    description = inspect.getdoc(func)
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    for dir_option in dir_options:
        command.add_argument(_to_flag(dir_option), required=True, metavar="FOLDER")
    return command


def _keyword_only_params(func: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(func).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))
