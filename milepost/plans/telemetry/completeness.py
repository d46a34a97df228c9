"""Completeness checks for readings, based on the fleet-wide watermark or each car's own marks.

A mark is a completeness marker: a car's declaration that it has sent all its readings up to a given event time.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.clock import millis
from milepost.functions.columns import all_not_null, union_all
from milepost.functions.measures import measure_inputs, count, max_measure, min_measure
from milepost.operators.running import aggregate_as_of
from milepost.sources.feeds import CAR_MARKS, CAR_READINGS, DELIVERY_COLUMN
from milepost.streaming.job import MicroBatch, StreamJob
from milepost.streaming.marks import incremental_flush
from milepost.streaming.replay import EACH_DELIVERY, replay, replay_deliveries
from milepost.streaming.watermarks import advance_watermark, detect_silences

# Timestamps should be ascending. With a 1 ms delay, a reading that repeats the latest timestamp is not late.
ASCENDING_DELAY_MS = 1


def start_watermark_log(job: StreamJob, readings: DataFrame) -> StreamingQuery:
    """For each delivery, append the resulting watermark and the counts of late and null-timestamp readings."""

    def process_batch(batch: MicroBatch) -> None:
        watermarks = advance_watermark(batch, batch.rows, "ts_ms", ASCENDING_DELAY_MS)
        batch.append(
            batch.rows.groupBy(DELIVERY_COLUMN).agg(
                F.count("*").alias("readings"),
                count_if(isnull("ts_ms")).alias("untimed"),
                watermarks.after_delivery().alias("watermark_ms"),
                count_if(watermarks.is_late("ts_ms")).alias("late"),
            )
        )

    return job.each_batch(readings.select(DELIVERY_COLUMN, "ts_ms"), process_batch)


def event_time_watermark(
    spark: SparkSession, data_dir: str, batches: int | None = EACH_DELIVERY
) -> DataFrame:
    """Return per-delivery counts of the readings a job would drop if it assumed ascending timestamps."""
    return replay_deliveries(
        spark, data_dir, [CAR_READINGS], start_watermark_log, batches
    ).result()


def start_silence_alerts(
    job: StreamJob, readings: DataFrame, *, timeout: timedelta = timedelta(minutes=5)
) -> StreamingQuery:
    """Append one alert each time the fleet-wide watermark shows that a car has sent no readings for `timeout`."""

    def process_batch(batch: MicroBatch) -> None:
        watermarks = advance_watermark(batch, batch.rows, "ts_ms", ASCENDING_DELAY_MS)
        timeouts = detect_silences(
            batch, batch.rows, watermarks, ["car_id"], "ts_ms", millis(timeout)
        )
        last_ms = col("last_time")
        batch.append(
            timeouts.select(
                "car_id",
                last_ms.alias("last_ts_ms"),
                (last_ms + millis(timeout)).alias("alert_ms"),
            )
        )

    return job.each_batch(
        readings.filter(all_not_null("car_id", "ts_ms")).select(
            DELIVERY_COLUMN, "car_id", "ts_ms"
        ),
        process_batch,
    )


def event_time_timers(
    spark: SparkSession, data_dir: str, batches: int | None = EACH_DELIVERY
) -> DataFrame:
    """Return the event times at which a car had sent no readings for five minutes."""
    return replay_deliveries(
        spark, data_dir, [CAR_READINGS], start_silence_alerts, batches
    ).result()


def start_mark_flushes(
    job: StreamJob, readings: DataFrame, marks: DataFrame
) -> StreamingQuery:
    """Buffer each car's readings until one of its marks covers them, then upsert one summary per mark."""
    measures = {
        "readings": count(),
        "first_ts_ms": min_measure("ts_ms"),
        "top_speed": max_measure("speed"),
    }
    reading_events = readings.filter(all_not_null("car_id", "ts_ms")).select(
        "car_id",
        col("seq").alias("position"),
        col("ts_ms").alias("time"),
        *measure_inputs(measures)
    )
    mark_events = marks.filter(all_not_null("car_id", "mark_ms")).selectExpr(
        "car_id", "after_seq AS position", "mark_ms AS time", "mark_id"
    )

    def process_batch(batch: MicroBatch) -> None:
        flushed = incremental_flush(batch, batch.rows, ["car_id"], measures)
        summaries = flushed.selectExpr(
            "mark_id",
            "car_id",
            "readings",
            "first_ts_ms",
            "time AS last_ts_ms",
            "top_speed",
        )
        batch.upsert(summaries, ["mark_id"])

    return job.each_batch(union_all(reading_events, mark_events), process_batch)


def marker_flush(spark: SparkSession, data_dir: str, batches: int = 1) -> DataFrame:
    """Return one summary per mark, covering the pending readings that it declared complete."""
    return replay(
        spark, data_dir, [CAR_READINGS, CAR_MARKS], start_mark_flushes, batches
    ).result()


def mark_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that arrived after their car had marked their event time complete, with their lateness."""
    readings_with_marks = aggregate_as_of(
        CAR_READINGS.read(spark, data_dir)
        .filter(all_not_null("car_id", "ts_ms"))
        .select("seq", "car_id", "ts_ms"),
        CAR_MARKS.read(spark, data_dir).drop(DELIVERY_COLUMN),
        ["car_id"],
        row_position="seq",
        event_position="after_seq",
        measures={"promised_ms": max_measure("mark_ms")},
        inclusive=False,
    )
    violations = readings_with_marks.filter(col("ts_ms") <= col("promised_ms"))
    return violations.withColumn("behind_ms", col("promised_ms") - col("ts_ms"))
