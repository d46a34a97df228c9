"""Streaming speed statistics over event-time windows.

Cars upload bursts of readings hours late, so by default these jobs never close a window. Their tables
reflect all readings received so far, and late data updates the affected rows.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.clock import millis
from milepost.functions.columns import all_not_null, floor_div
from milepost.functions.measures import Measures, count, max_measure, top_row
from milepost.operators.windows import (
    SESSION_PIECE,
    group_by_window,
    merge_sessions,
    session_pieces,
)
from milepost.plans.telemetry.ingest import select_speed_readings
from milepost.sources.feeds import CAR_READINGS, DELIVERY_COLUMN
from milepost.streaming.job import MicroBatch, StreamJob
from milepost.streaming.keyed import revise_trailing_rows
from milepost.streaming.periods import PERIOD
from milepost.streaming.replay import EACH_DELIVERY, replay, replay_deliveries
from milepost.streaming.watermarks import advance_watermark, close_sessions

MINUTE = timedelta(minutes=1)
SESSION_GAP = timedelta(minutes=1)

_SESSION_COLUMN_RENAMES = {"first_time": "first_ts_ms", "last_time": "last_ts_ms"}


def start_speed_statistics(
    job: StreamJob,
    readings: DataFrame,
    *,
    size: timedelta = MINUTE,
    lateness: timedelta | None = None,
) -> StreamingQuery:
    """Upsert each car's minimum, maximum and mean speed per tumbling window."""
    aggregates = {
        "readings": F.count("*"),
        "min_speed": F.min("speed"),
        "top_speed": F.max("speed"),
        "mean_speed": avg("speed"),
    }
    windows = group_by_window(
        select_speed_readings(readings),
        ["car_id"],
        "ts_ms",
        aggregates,
        size=size,
        lateness=lateness,
    )
    speed_stats = windows.select(
        "car_id", col("window_start").alias("window_start_ms"), *aggregates
    )
    return job.upsert(speed_stats, ["car_id", "window_start_ms"])


def tumbling_speed_windows(
    spark: SparkSession, data_dir: str, batches: int = 1
) -> DataFrame:
    """Return speed statistics per car and minute."""
    return replay(
        spark, data_dir, [CAR_READINGS], start_speed_statistics, batches
    ).result()


def start_sliding_top_speeds(
    job: StreamJob,
    readings: DataFrame,
    *,
    size: timedelta = timedelta(seconds=10),
    slide: timedelta = timedelta(seconds=5),
    lateness: timedelta | None = None,
) -> StreamingQuery:
    """Upsert each car's fastest reading per sliding window. Ties go to the earliest arrival."""
    aggregates = {"readings": F.count("*"), "top": F.max(top_row("speed", "seq").value)}
    windows = group_by_window(
        select_speed_readings(readings),
        ["car_id"],
        "ts_ms",
        aggregates,
        size=size,
        slide=slide,
        lateness=lateness,
    )
    top_speeds = windows.selectExpr(
        "car_id",
        "window_start AS window_start_ms",
        "readings",
        "top.speed AS top_speed",
        "top.seq AS top_seq",
    )
    return job.upsert(top_speeds, ["car_id", "window_start_ms"])


def sliding_speed_windows(
    spark: SparkSession, data_dir: str, batches: int = 1
) -> DataFrame:
    """Return each car's fastest reading per ten-second window, sliding every five seconds."""
    return replay(
        spark, data_dir, [CAR_READINGS], start_sliding_top_speeds, batches
    ).result()


def start_session_pieces(
    job: StreamJob, readings: DataFrame, *, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Upsert each car's partial driving sessions, which `read_sessions` merges into full sessions.

    A late reading may bridge two sessions, but it updates only one partial session, so no row is ever retracted.
    """
    partial_sessions = session_pieces(
        readings.filter(all_not_null("car_id")),
        ["car_id"],
        "ts_ms",
        millis(gap),
        _session_measures(),
    )
    return job.upsert(partial_sessions, ["car_id", SESSION_PIECE])


def read_sessions(job: StreamJob, *, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return the current merged sessions, including those that are still open."""
    merged = merge_sessions(job.result(), ["car_id"], millis(gap), _session_measures())
    return merged.withColumnsRenamed(_SESSION_COLUMN_RENAMES)


def driving_sessions(spark: SparkSession, data_dir: str, batches: int = 1) -> DataFrame:
    """Return each car's driving sessions, split at inactivity gaps longer than one minute."""
    return read_sessions(
        replay(spark, data_dir, [CAR_READINGS], start_session_pieces, batches)
    )


def start_finished_sessions(
    job: StreamJob,
    readings: DataFrame,
    *,
    gap: timedelta = SESSION_GAP,
    delay: timedelta = 10 * MINUTE,
) -> StreamingQuery:
    """Append each driving session once the watermark closes it. Readings more than `delay` late are dropped."""

    def append_closed_sessions(batch: MicroBatch) -> None:
        watermarks = advance_watermark(batch, batch.rows, "ts_ms", millis(delay))
        closed = close_sessions(
            batch,
            batch.rows,
            watermarks,
            ["car_id"],
            "ts_ms",
            millis(gap),
            _session_measures(),
        )
        batch.append(closed.withColumnsRenamed(_SESSION_COLUMN_RENAMES))

    timestamped_readings = readings.filter(all_not_null("car_id", "ts_ms")).select(
        DELIVERY_COLUMN, "car_id", "ts_ms", "speed"
    )
    return job.each_batch(timestamped_readings, append_closed_sessions)


def finished_sessions_job(
    spark: SparkSession, data_dir: str, batches: int | None = EACH_DELIVERY
) -> DataFrame:
    """Return the driving sessions closed by the watermark, each with the delivery that closed it."""
    return replay_deliveries(
        spark, data_dir, [CAR_READINGS], start_finished_sessions, batches
    ).result()


def start_moving_mean_speeds(
    job: StreamJob, readings: DataFrame, *, frame_rows: int = 10
) -> StreamingQuery:
    """Maintain each reading's moving average speed over its car's last `frame_rows` readings by event time."""

    def compute_moving_mean(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - frame_rows, 0)
        return {
            "frame_rows": F.count("*").over(frame).cast("int"),
            "mean_speed": avg("speed").over(frame),
        }

    def update_moving_means(batch: MicroBatch) -> None:
        hour = floor_div("ts_ms", millis(60 * MINUTE))
        revise_trailing_rows(
            batch,
            batch.rows,
            ["car_id"],
            ["ts_ms", "seq"],
            period=hour,
            reach=frame_rows - 1,
            look_back=compute_moving_mean,
        )

    return job.each_batch(select_speed_readings(readings), update_moving_means)


def over_window_rows_stream(
    spark: SparkSession, data_dir: str, batches: int = 1
) -> DataFrame:
    """Return each reading with its car's mean speed over the current and nine preceding readings."""
    return (
        replay(spark, data_dir, [CAR_READINGS], start_moving_mean_speeds, batches)
        .result()
        .drop("speed", PERIOD)
    )


def _session_measures() -> Measures:
    return {"readings": count(), "top_speed": max_measure("speed")}
