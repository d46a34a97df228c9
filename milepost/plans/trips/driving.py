"""Driving metrics computed from the telemetry readings and GPS fixes recorded during each trip."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import col, lag, struct, try_divide, zeroifnull

from milepost.functions.clock import ceil_millis, floor_millis
from milepost.functions.columns import all_not_null
from milepost.functions.geo import CITY, Point, distance_km
from milepost.functions.measures import count, max_measure, min_measure, top_row, total
from milepost.operators.frames import with_trailing_row_window
from milepost.operators.intervals import aggregate_intervals
from milepost.plans.positions.density import FIX
from milepost.plans.telemetry.ingest import has_valid_speed
from milepost.plans.trips.selection import deduplicate_trips
from milepost.sources.feeds import CAR_POSITIONS, CAR_READINGS, DELIVERY_COLUMN, TRIPS
from milepost.storage import materialize


def trip_top_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fastest valid reading for each trip that has one. Ties go to the earliest arrival."""
    readings = CAR_READINGS.read(spark, data_dir).filter(has_valid_speed())
    return aggregate_intervals(
        _load_trip_times(spark, data_dir),
        readings.select("seq", "car_id", "ts_ms", "speed"),
        ["car_id"],
        interval_id="trip_id",
        start=ceil_millis("start_ts"),
        end=floor_millis("end_ts"),
        position="ts_ms",
        measures={"readings": count(), "top": top_row("speed", "seq", ["ts_ms"])},
    ).selectExpr(
        "trip_id",
        "car_id",
        "readings",
        "top.speed AS top_speed",
        "top.seq AS top_seq",
        "top.ts_ms AS top_ts_ms",
    )


def trip_detour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of track length to straight-line distance for trips with two or more GPS fixes in the city."""

    def get_previous_fix(window: WindowSpec) -> dict[str, Column]:
        return {"previous": lag(struct("lon", "lat")).over(window)}

    fixes = (
        CAR_POSITIONS.read(spark, data_dir)
        .filter(CITY.contains(FIX))
        .filter(all_not_null("car_id", "ts"))
    )
    fixes_with_previous = with_trailing_row_window(
        fixes.drop(DELIVERY_COLUMN), ["car_id"], ["ts", "seq"], 1, get_previous_fix
    )
    leg_km = zeroifnull(distance_km(Point("previous.lon", "previous.lat"), FIX))
    fix = struct("ts", "seq", "lon", "lat", "leg_km")
    tracks = aggregate_intervals(
        _load_trip_times(spark, data_dir),
        materialize(fixes_with_previous.withColumn("leg_km", leg_km).drop("previous")),
        ["car_id"],
        interval_id="trip_id",
        start="start_ts",
        end="end_ts",
        position="ts",
        measures={
            "fixes": count(),
            "legs_km": total("leg_km"),
            "first": min_measure(fix),
            "last": max_measure(fix),
        },
    )
    # Exclude the leg ending at the trip's first fix, since it began before the trip.
    track_km = col("legs_km") - col("first.leg_km")
    direct_km = distance_km(
        Point("first.lon", "first.lat"), Point("last.lon", "last.lat")
    )
    return (
        tracks.filter(col("fixes") >= 2)
        .select(
            "trip_id", "fixes", track_km.alias("track_km"), direct_km.alias("direct_km")
        )
        .withColumn("detour", try_divide("track_km", "direct_km"))
    )


def _load_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        deduplicate_trips(TRIPS.read(spark, data_dir), "car_id", "start_ts", "end_ts")
    )
