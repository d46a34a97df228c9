"""Top speeds and smoothed speeds, computed from each car's readings in arrival order."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, unix_millis
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.clock import millis
from milepost.functions.columns import all_not_null, is_finite
from milepost.functions.measures import count, max_measure, top_row
from milepost.functions.text import text_line
from milepost.operators.folds import STATE, FoldResult, Reduce, fold_by_key
from milepost.operators.frames import with_trailing_time_window
from milepost.operators.running import running
from milepost.operators.triggers import IncreaseTrigger, RecentMaxOnTrigger
from milepost.plans.telemetry.ingest import select_speed_readings
from milepost.sources.feeds import CAR_READINGS
from milepost.streaming.job import MicroBatch, StreamJob
from milepost.streaming.keyed import incremental_fold
from milepost.streaming.replay import replay

# A car's top speed over the `LOOKBACK` window is reported whenever it has covered more than this many metres.
REPORT_METRES = 50.0
LOOKBACK = timedelta(seconds=10)

# Report line format: processing time, then the car ID, speed, odometer and event time of the fastest reading.
REPORT_LINE_FORMAT = "current timestamp:%s, (%s,%s,%s,%s)"


def top_speeds(
    readings: DataFrame, metres: float = REPORT_METRES, horizon: timedelta = LOOKBACK
) -> DataFrame:
    """Compute the same reports as `start_top_speeds` in batch mode."""
    return _select_top_speed_reports(
        fold_by_key(
            _filter_complete_readings(readings),
            ["car_id"],
            ["seq"],
            _top_speed_fold(metres, horizon),
        )
    )


def start_top_speeds(
    job: StreamJob,
    readings: DataFrame,
    *,
    metres: float = REPORT_METRES,
    horizon: timedelta = LOOKBACK
) -> StreamingQuery:
    """Write a car's fastest reading in the lookback window `horizon` each time it covers more than `metres`."""
    fold = _top_speed_fold(metres, horizon)
    line = text_line(
        REPORT_LINE_FORMAT,
        unix_millis(current_timestamp()),
        "car_id",
        "speed",
        "distance",
        "ts_ms",
    )

    def write_reports(batch: MicroBatch) -> None:
        batch.append_with_lines(
            _select_top_speed_reports(
                incremental_fold(batch, batch.rows, ["car_id"], ["seq"], fold)
            ),
            line,
        )

    return job.in_order(_filter_complete_readings(readings), write_reports)


def top_speed_job(spark: SparkSession, data_dir: str, batches: int = 1) -> DataFrame:
    """Return each car's fastest reading of the last ten seconds for every 50 metres it covers."""
    return replay(spark, data_dir, [CAR_READINGS], start_top_speeds, batches).result()


def top_speed_10ms(spark: SparkSession, data_dir: str, batches: int = 1) -> DataFrame:
    """Return top-speed reports using the legacy 10 ms lookback window, which rarely contains two readings."""
    start_query = partial(start_top_speeds, horizon=timedelta(milliseconds=10))
    return replay(spark, data_dir, [CAR_READINGS], start_query, batches).result()


def top_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the top-speed reports from stored history in one batch query, with no checkpoint or sink."""
    return top_speeds(CAR_READINGS.read(spark, data_dir))


def delta_trigger(
    spark: SparkSession, data_dir: str, metres: float = REPORT_METRES
) -> DataFrame:
    """Return the readings where a car's odometer has increased by more than `metres` since the trigger last fired.

    After an odometer reset, the trigger does not fire until the odometer has passed its previous anchor value.
    """
    readings = CAR_READINGS.read(spark, data_dir).filter(
        all_not_null("car_id") & is_finite("distance")
    )
    trigger = IncreaseTrigger(["seq", "distance"], "distance", metres)
    firings = fold_by_key(
        readings.select("seq", "car_id", "distance"), ["car_id"], ["seq"], trigger
    ).emitted()
    return firings.select(
        "seq", "car_id", "firing_no", col("anchor.seq").alias("anchor_seq"), "delta"
    )


def time_evictor(
    spark: SparkSession, data_dir: str, horizon: timedelta = LOOKBACK
) -> DataFrame:
    """Return each reading with its car's reading count and top speed over the lookback window `horizon`."""
    readings = select_speed_readings(CAR_READINGS.read(spark, data_dir))
    measures = {"kept": count(), "top_speed": max_measure("speed")}
    return with_trailing_time_window(
        readings, ["car_id"], "ts_ms", millis(horizon), measures
    ).drop("speed")


def running_max_by_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its car's running maximum speed. Ties go to the latest arrival."""
    readings = CAR_READINGS.read(spark, data_dir).filter(
        all_not_null("car_id", "speed")
    )
    readings = readings.select("seq", "car_id", "speed", "ts_ms")
    fastest_reading = top_row("speed", "seq", ["ts_ms"], last_wins=True)
    return running(
        readings, ["car_id"], ["seq"], through={"top": fastest_reading}
    ).selectExpr(
        "seq",
        "car_id",
        "top.seq AS top_seq",
        "top.speed AS top_speed",
        "top.ts_ms AS top_ts_ms",
    )


def smooth(smoothed: float, speed: float) -> float:
    """Apply one step of exponential smoothing with a smoothing factor of 0.1."""
    return 0.9 * smoothed + 0.1 * speed


def start_smoothed_speeds(
    job: StreamJob,
    readings: DataFrame,
    combine: Callable[[float, float], float] = smooth,
) -> StreamingQuery:
    """Reduce each car's speeds with `combine`, which may be order-dependent, and upsert the result."""

    def combine_readings(acc: dict, reading: dict) -> dict:
        return {"seq": reading["seq"], "speed": combine(acc["speed"], reading["speed"])}

    def fold_batch(batch: MicroBatch) -> None:
        fold_result = incremental_fold(
            batch,
            batch.rows,
            ["car_id"],
            ["seq"],
            Reduce(["seq", "speed"], combine_readings),
        )
        state = col(STATE)
        latest = fold_result.states().select(
            "car_id",
            state["reduced"]["speed"].alias("smoothed_speed"),
            state["rows"].alias("readings"),
            state["reduced"]["seq"].alias("last_seq"),
        )
        batch.upsert(latest, ["car_id"])

    speeds = readings.filter(all_not_null("car_id", "speed")).select(
        "seq", "car_id", col("speed").cast("double")
    )
    return job.in_order(speeds, fold_batch)


def keyed_reduce(spark: SparkSession, data_dir: str, batches: int = 1) -> DataFrame:
    """Return each car's exponentially smoothed speed after its last reading."""
    return replay(
        spark, data_dir, [CAR_READINGS], start_smoothed_speeds, batches
    ).result()


def start_running_smoothing(
    job: StreamJob,
    readings: DataFrame,
    combine: Callable[[float, float], float] = smooth,
) -> StreamingQuery:
    """Append each reading with the running result of reducing its car's speeds with `combine`."""

    def combine_readings(acc: dict, reading: dict) -> dict:
        return {"value": combine(acc["value"], reading["value"])}

    def fold_batch(batch: MicroBatch) -> None:
        fold = Reduce(["value"], combine_readings, emit_each=True)
        emitted = incremental_fold(
            batch, batch.rows, ["car_id"], ["seq"], fold
        ).emitted()
        batch.append(
            emitted.selectExpr(
                "seq", "car_id", "speed", "reduced.value AS smoothed_speed"
            )
        )

    speeds = readings.filter(all_not_null("car_id", "speed")).selectExpr(
        "seq", "car_id", "speed", "double(speed) AS value"
    )
    return job.in_order(speeds, fold_batch)


def running_reduce(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    """Return each reading with its car's running smoothed speed, from a run stopped halfway and resumed."""
    return replay(
        spark, data_dir, [CAR_READINGS], start_running_smoothing, batches
    ).result()


def _filter_complete_readings(readings: DataFrame) -> DataFrame:
    is_complete = all_not_null("car_id", "speed", "ts_ms") & is_finite("distance")
    return readings.filter(is_complete).select(
        "seq", "car_id", "speed", "distance", "ts_ms"
    )


def _top_speed_fold(metres: float, horizon: timedelta) -> RecentMaxOnTrigger:
    trigger = IncreaseTrigger(["seq", "distance"], "distance", metres)
    return RecentMaxOnTrigger(
        trigger, by="speed", time="ts_ms", horizon=millis(horizon)
    )


def _select_top_speed_reports(fold_result: FoldResult) -> DataFrame:
    return fold_result.emitted().selectExpr(
        "car_id",
        "seq AS fire_seq",
        "top.seq AS top_seq",
        "top.speed",
        "top.distance",
        "top.ts_ms",
    )
