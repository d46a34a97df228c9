"""Join position fixes with the speed readings taken just before them."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    timestamp_millis,
)
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.clock import (
    ceil_millis,
    epoch_micros,
    floor_millis,
    micros,
    millis,
    to_instant,
)
from milepost.functions.columns import all_not_null, floor_div
from milepost.functions.measures import max_measure
from milepost.operators.intervals import join_within
from milepost.operators.running import aggregate_as_of
from milepost.plans.positions.density import fixes_on_grid
from milepost.plans.telemetry.ingest import has_valid_speed
from milepost.sources.feeds import CAR_POSITIONS, CAR_READINGS, DELIVERY_COLUMN
from milepost.streaming.job import MicroBatch, StreamJob
from milepost.streaming.joins import (
    connect_streams,
    incremental_bounded_join,
    incremental_join,
    stream_interval_join,
)
from milepost.streaming.periods import PERIOD
from milepost.streaming.replay import replay, replay_deliveries

# A reading matches a fix if it was taken at most this long before the fix.
JOIN_TOLERANCE = timedelta(seconds=2)

# Audit table of the bounded join: counts of rows dropped in each delivery and left in state after it.
AUDIT_TABLE = "account"

# Timestamps from faulty clocks are clamped to this bound, which exceeds any fix time without overflowing
# when converted to microseconds.
_MAX_MILLIS = 2**52

_PAIR_COLUMNS = ("fix_seq", "reading_seq", "car_id", "ts", "lon", "lat", "speed")


def start_speed_join(
    job: StreamJob,
    fixes: DataFrame,
    readings: DataFrame,
    *,
    reach: timedelta = JOIN_TOLERANCE,
    lateness: timedelta | None = None,
) -> StreamingQuery:
    """Join each fix with its car's readings taken up to `reach` earlier, appending each pair once.

    By default rows stay in the join state indefinitely. With `lateness`, they are evicted once both streams
    have advanced that far past them, which bounds the state.
    """
    fixes, readings = _prepare_join_inputs(fixes, readings)
    fixes = fixes.drop(DELIVERY_COLUMN)
    readings = readings.drop(DELIVERY_COLUMN)
    if lateness is not None:
        pairs = stream_interval_join(
            fixes.withColumn("fix_time", to_instant("ts")),
            readings.withColumn("reading_time", timestamp_millis("ts_ms")),
            ["car_id"],
            left_time="fix_time",
            right_time="reading_time",
            reach=reach,
            lateness=lateness,
        )
        return job.append(pairs.select(*_PAIR_COLUMNS))

    period_ms = millis(max(reach, timedelta(minutes=1)))
    connected_stream = connect_streams(
        fixes.withColumn(PERIOD, floor_div(floor_millis("ts"), period_ms)),
        readings.withColumn(PERIOD, floor_div("ts_ms", period_ms)),
        ["car_id", PERIOD],
    )

    def join_rows(fix_rows: DataFrame, reading_rows: DataFrame) -> DataFrame:
        return _join_fixes_to_readings(
            fix_rows.drop(PERIOD), reading_rows.drop(PERIOD), reach
        )

    def process_batch(batch: MicroBatch) -> None:
        batch.append(
            incremental_join(batch, join_rows, ["car_id"]).select(*_PAIR_COLUMNS)
        )

    return job.each_batch(connected_stream, process_batch)


def start_bounded_speed_join(
    job: StreamJob,
    fixes: DataFrame,
    readings: DataFrame,
    *,
    reach: timedelta = JOIN_TOLERANCE,
    delay: timedelta = timedelta(minutes=10),
) -> StreamingQuery:
    """Join fixes and readings like `start_speed_join`, but drop rows arriving more than `delay` behind both feeds.

    `joined_by` records the delivery that produced each pair. Rows are evicted from state as the watermark passes
    them, as recorded in `AUDIT_TABLE`. Unlike with `lateness`, the output does not depend on how deliveries are
    split into batches.
    """
    fixes, readings = _prepare_join_inputs(fixes, readings)
    reading_time = greatest(least("ts_ms", lit(_MAX_MILLIS)), lit(-_MAX_MILLIS)) * 1000
    connected_stream = connect_streams(
        fixes.withColumn("time", epoch_micros("ts")),
        readings.withColumn("time", reading_time),
        [DELIVERY_COLUMN, "time"],
    )

    def join_rows(fix_rows: DataFrame, reading_rows: DataFrame) -> DataFrame:
        pairs = _join_fixes_to_readings(
            fix_rows.drop("time").withColumnRenamed(DELIVERY_COLUMN, "fix_delivery"),
            reading_rows,
            reach,
        )
        return pairs.withColumn("joined_by", greatest("fix_delivery", DELIVERY_COLUMN))

    def process_batch(batch: MicroBatch) -> None:
        pairs, audit_rows = incremental_bounded_join(
            batch, join_rows, "time", micros(reach), micros(delay)
        )
        batch.meanwhile(partial(batch.append, audit_rows, AUDIT_TABLE))
        batch.append(pairs.select(*_PAIR_COLUMNS, "joined_by"))

    return job.each_batch(connected_stream, process_batch)


def stream_join_bounded(
    spark: SparkSession, data_dir: str, batches: int | None = 3
) -> DataFrame:
    """Return the `stream_join` pairs for rows that arrived at most ten minutes behind the slower feed."""
    return replay_deliveries(
        spark,
        data_dir,
        [CAR_POSITIONS, CAR_READINGS],
        start_bounded_speed_join,
        batches,
    ).result()


def stream_join(spark: SparkSession, data_dir: str, batches: int = 1) -> DataFrame:
    """Return each fix paired with every reading of the same car from the preceding two seconds."""
    return replay(
        spark, data_dir, [CAR_POSITIONS, CAR_READINGS], start_speed_join, batches
    ).result()


def cell_speed_map(
    spark: SparkSession, data_dir: str, reach: timedelta = JOIN_TOLERANCE
) -> DataFrame:
    """Build a congestion map of mean and maximum speed per grid cell, using the car's latest reading as of each fix."""
    fixes = fixes_on_grid(
        CAR_POSITIONS.read(spark, data_dir).filter(all_not_null("car_id", "ts"))
    )
    readings = CAR_READINGS.read(spark, data_dir).filter(has_valid_speed())
    matched_fixes = aggregate_as_of(
        fixes.select("seq", "car_id", "ts", "cell_id"),
        readings.select("seq", "car_id", "ts_ms", "speed"),
        ["car_id"],
        row_position=floor_millis("ts"),
        event_position="ts_ms",
        measures={"latest": max_measure(struct("ts_ms", "seq", "speed"))},
    ).filter(col("latest.ts_ms") >= ceil_millis("ts") - millis(reach))
    return matched_fixes.groupBy("cell_id").agg(
        count("*").alias("fixes"),
        avg("latest.speed").alias("mean_speed"),
        F.max("latest.speed").alias("top_speed"),
    )


def _prepare_join_inputs(
    fixes: DataFrame, readings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return (
        fixes.filter(all_not_null("car_id", "ts")).withColumnRenamed("seq", "fix_seq"),
        readings.filter(all_not_null("car_id", "ts_ms"))
        .withColumnRenamed("seq", "reading_seq")
        .drop("distance"),
    )


def _join_fixes_to_readings(
    fixes: DataFrame, readings: DataFrame, reach: timedelta
) -> DataFrame:
    start = ceil_millis("ts") - millis(reach)
    end = floor_millis("ts")
    return join_within(
        fixes,
        readings,
        ["car_id"],
        start=start,
        end=end,
        position="ts_ms",
        usual_length=millis(reach),
    )
