"""Archive, reorder and downsample the stream of position fixes."""

import math
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import array, col, inline, isnull, lag, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.clock import epoch_micros, from_epoch_micros, micros
from milepost.functions.columns import all_not_null, floor_div, is_finite, union_all
from milepost.functions.geo import CITY, KM_PER_DEGREE, Box
from milepost.functions.measures import count
from milepost.operators.fold_rows import Row
from milepost.operators.triggers import DeltaTrigger
from milepost.plans.positions.density import FIX
from milepost.sources.feeds import CAR_POSITIONS, DELIVERY_COLUMN, TRIPS
from milepost.streaming.job import ROWS, MicroBatch, StreamJob
from milepost.streaming.keyed import (
    incremental_fold,
    update_running_aggregates,
    revise_trailing_rows,
)
from milepost.streaming.replay import EACH_DELIVERY, replay, replay_deliveries
from milepost.streaming.watermarks import advance_watermark, release_in_order

SIDE_OUTPUT = "side"


def has_valid_coordinates() -> Column:
    """Return whether a fix's coordinates are finite and not (0, 0), which devices report when they have no fix."""
    return is_finite("lon") & is_finite("lat") & ((col("lon") != 0) | (col("lat") != 0))


def start_archive(job: StreamJob, fixes: DataFrame) -> StreamingQuery:
    """Append each fix to an archive with a per-car sequence number, so gaps and duplicates can be detected."""

    def process_batch(batch: MicroBatch) -> None:
        numbered_fixes = update_running_aggregates(
            batch, batch.rows, ["car_id"], ["seq"], {"fix_no": count()}
        )
        batch.append(
            numbered_fixes.withColumn(
                "fix_no", when(all_not_null("car_id"), col("fix_no"))
            )
        )

    return job.in_order(fixes.select("seq", "car_id", "ts"), process_batch)


def exactly_once_resume(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Return the archived fixes after a run that is stopped halfway and resumed from its checkpoint."""
    return replay(spark, data_dir, [CAR_POSITIONS], start_archive, batches).result()


def start_late_routing(
    job: StreamJob, fixes: DataFrame, *, delay: timedelta = timedelta(minutes=1)
) -> StreamingQuery:
    """Append on-time fixes to the main table, and fixes that are late or have no timestamp to `SIDE_OUTPUT`."""

    def process_batch(batch: MicroBatch) -> None:
        event_time = epoch_micros("ts")
        watermarks = advance_watermark(batch, batch.rows, event_time, micros(delay))
        status = (
            when(isnull("ts"), "untimed")
            .when(watermarks.is_late(event_time), "late")
            .otherwise("on_time")
        )
        classified_fixes = batch.rows.withColumns(
            {"watermark": from_epoch_micros(watermarks.on_arrival()), "status": status}
        )
        output_table = when(col("status") == "on_time", ROWS).otherwise(SIDE_OUTPUT)
        batch.append_routed(
            classified_fixes.withColumn("output", output_table),
            "output",
            [ROWS, SIDE_OUTPUT],
        )

    return job.each_batch(fixes, process_batch)


def late_records(
    spark: SparkSession, data_dir: str, batches: int | None = EACH_DELIVERY
) -> DataFrame:
    """Return each fix with the watermark at its arrival and its `status`: `on_time`, `late` or `untimed`."""
    job = replay_deliveries(
        spark, data_dir, [CAR_POSITIONS], start_late_routing, batches
    )
    return union_all(job.result(), job.result(SIDE_OUTPUT)).select(
        "seq", DELIVERY_COLUMN, "ts", "watermark", "status"
    )


def start_reordering(
    job: StreamJob, fixes: DataFrame, *, delay: timedelta = timedelta(minutes=10)
) -> StreamingQuery:
    """Emit each car's fixes in event-time order, buffering for `delay` to allow for out-of-order arrivals."""

    def process_batch(batch: MicroBatch) -> None:
        event_time = epoch_micros("ts")
        watermarks = advance_watermark(batch, batch.rows, event_time, micros(delay))
        ordered_fixes = release_in_order(
            batch, batch.rows, watermarks, ["car_id"], event_time, ["ts", "seq"]
        )
        batch.append(
            ordered_fixes.select("seq", "car_id", "ts", "place", "released_by")
        )

    return job.each_batch(
        fixes.filter(all_not_null("car_id", "ts")).select(
            DELIVERY_COLUMN, "seq", "car_id", "ts"
        ),
        process_batch,
    )


def stream_reorder(
    spark: SparkSession, data_dir: str, batches: int | None = EACH_DELIVERY
) -> DataFrame:
    """Return the reordered fixes with their per-car sequence number (`place`) and the delivery that released them."""
    return replay_deliveries(
        spark, data_dir, [CAR_POSITIONS], start_reordering, batches
    ).result()


def start_fence_watch(
    job: StreamJob, fixes: DataFrame, fence: Box = CITY
) -> StreamingQuery:
    """Maintain a table recording whether each fix, and its car's previous fix, is inside the geofence.

    `read_crossings` selects the rows where the two differ. A late fix can add or retract a crossing.
    """

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_seq": lag("seq").over(window),
            "was_inside": lag("is_inside").over(window),
        }

    def process_batch(batch: MicroBatch) -> None:
        hour = floor_div(epoch_micros("ts"), micros(timedelta(hours=1)))
        revise_trailing_rows(
            batch,
            batch.rows,
            ["car_id"],
            ["ts", "seq"],
            period=hour,
            reach=1,
            look_back=build_lag_columns,
        )

    valid_fixes = fixes.filter(all_not_null("car_id", "ts")).filter(
        has_valid_coordinates()
    )
    return job.each_batch(
        valid_fixes.select(
            "seq", "car_id", "ts", fence.contains(FIX).alias("is_inside")
        ),
        process_batch,
    )


def read_crossings(job: StreamJob) -> DataFrame:
    """Return the fixes at which a car entered or left the geofence."""
    crossing = when(col("is_inside"), "enter").otherwise("leave").alias("crossing")
    transitions = job.result().filter(col("is_inside") != col("was_inside"))
    return transitions.select("seq", "car_id", "ts", crossing, "previous_seq")


def geofence_crossings(
    spark: SparkSession, data_dir: str, batches: int = 1
) -> DataFrame:
    """Return the fixes at which a car entered or left the city, based on event-time order."""
    return read_crossings(
        replay(spark, data_dir, [CAR_POSITIONS], start_fence_watch, batches)
    )


def km_apart(anchor: Row, fix: Row) -> float:
    """Return the distance between two fixes in kilometres. Scalar equivalent of `distance_km`."""
    north_degrees = fix["lat"] - anchor["lat"]
    east_degrees = (fix["lon"] - anchor["lon"]) * math.cos(math.radians(fix["lat"]))
    return KM_PER_DEGREE * math.sqrt(
        north_degrees * north_degrees + east_degrees * east_degrees
    )


def start_thinning(
    job: StreamJob,
    fixes: DataFrame,
    delta: Callable[[Row, Row], float] = km_apart,
    *,
    threshold: float = 0.5,
) -> StreamingQuery:
    """Downsample fixes within the city, emitting only those more than `threshold` from the car's last emitted fix."""
    trigger = DeltaTrigger(["seq", "lon", "lat"], delta, threshold)

    def process_batch(batch: MicroBatch) -> None:
        emitted_fixes = incremental_fold(
            batch, batch.rows, ["car_id"], ["seq"], trigger
        ).emitted()
        batch.append(
            emitted_fixes.selectExpr(
                *batch.rows.columns, "anchor.seq AS anchor_seq", "delta AS km"
            )
        )

    city_fixes = fixes.filter(all_not_null("car_id") & CITY.contains(FIX))
    return job.in_order(
        city_fixes.select("seq", "car_id", "ts", "lon", "lat"), process_batch
    )


def track_thinning(spark: SparkSession, data_dir: str, batches: int = 1) -> DataFrame:
    """Return each car's track, downsampled to one fix per half kilometre."""
    return replay(spark, data_dir, [CAR_POSITIONS], start_thinning, batches).result()


def start_point_stream(
    job: StreamJob, fixes: DataFrame, trips: DataFrame
) -> StreamingQuery:
    """Union fixes, trip starts and trip ends into one table of points, keeping duplicates."""
    fix_points = fixes.selectExpr(
        "'fix' AS kind", "seq AS source_id", "car_id", "ts", "lon", "lat"
    )
    trip_endpoints = (
        struct(
            lit(endpoint).alias("kind"),
            col("trip_id").alias("source_id"),
            "car_id",
            *(col(f"{endpoint}_{name}").alias(name) for name in ("ts", "lon", "lat")),
        )
        for endpoint in ("start", "end")
    )
    return job.append(
        union_all(fix_points, trips.select(inline(array(*trip_endpoints))))
    )


def union_streams(spark: SparkSession, data_dir: str, batches: int = 1) -> DataFrame:
    """Return all known car locations from fixes and trip endpoints, distinguished by `kind`."""
    return replay(
        spark, data_dir, [CAR_POSITIONS, TRIPS], start_point_stream, batches
    ).result()
