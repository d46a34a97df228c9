"""Trip distances and headings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour, percentile_approx, when

from milepost.functions.columns import all_not_null
from milepost.functions.geo import (
    WORLD,
    distance_km,
    heading,
    legacy_distance_km,
    legacy_heading,
)
from milepost.plans.trips.selection import (
    END,
    START,
    deduplicate_trips,
    filter_within_geofence,
)
from milepost.sources.feeds import TRIPS

QUANTILES = {"p50_km": 0.5, "p90_km": 0.9, "p99_km": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's straight-line distance by the current and legacy formulas, or null for invalid coordinates."""
    has_valid_coordinates = WORLD.contains(START) & WORLD.contains(END)
    return deduplicate_trips(
        TRIPS.read(spark, data_dir),
        km=when(has_valid_coordinates, distance_km(START, END)),
        legacy_km=when(has_valid_coordinates, legacy_distance_km(START, END)),
    )


def trip_distance_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, total distance and maximum distance of trips within the city, per car and day."""
    trips = filter_within_geofence(TRIPS.read(spark, data_dir)).filter(
        all_not_null("car_id", "start_ts")
    )
    return (
        deduplicate_trips(
            trips,
            "car_id",
            trip_day=col("start_ts").cast("date"),
            km=distance_km(START, END),
        )
        .groupBy("car_id", "trip_day")
        .agg(
            count("*").alias("trips"),
            F.sum("km").alias("total_km"),
            F.max("km").alias("longest_km"),
        )
    )


def approx_trip_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of trip distance for each hour of the day."""
    trips = filter_within_geofence(TRIPS.read(spark, data_dir)).filter(
        all_not_null("start_ts")
    )
    estimates = percentile_approx("km", list(QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        deduplicate_trips(
            trips, start_hour=hour("start_ts"), km=distance_km(START, END)
        )
        .groupBy("start_hour")
        .agg(
            count("*").alias("trips"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def trip_heading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips within the city by heading, in whole degrees clockwise from east."""
    return _count_headings(TRIPS.read(spark, data_dir), heading(START, END))


def trip_heading_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by heading using the legacy formula, which assigns 359 to zero-distance trips."""
    return _count_headings(TRIPS.read(spark, data_dir), legacy_heading(START, END))


def _count_headings(trips: DataFrame, heading_degrees: Column) -> DataFrame:
    headings = deduplicate_trips(
        filter_within_geofence(trips), heading=heading_degrees
    ).filter(all_not_null("heading"))
    return headings.groupBy("heading").agg(count("*").alias("trips"))
