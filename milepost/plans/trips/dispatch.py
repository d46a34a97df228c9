"""Trip dispatch efficiency analysis."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from milepost.functions.clock import epoch_micros, micros
from milepost.functions.columns import all_not_null
from milepost.functions.geo import CITY
from milepost.operators.nearest import join_nearest_recent
from milepost.plans.positions.density import FIX
from milepost.plans.trips.selection import START, deduplicate_trips
from milepost.sources.feeds import CAR_POSITIONS, TRIPS
from milepost.storage import materialize


def nearest_car(
    spark: SparkSession, data_dir: str, lookback: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """For each trip starting in the city, find the nearest other car in the city in the preceding `lookback`, if any."""
    city_trips = TRIPS.read(spark, data_dir).filter(
        all_not_null("start_ts") & CITY.contains(START)
    )
    starts = materialize(
        deduplicate_trips(
            city_trips,
            "car_id",
            "start_lon",
            "start_lat",
            start_time=epoch_micros("start_ts"),
        )
    )
    car_positions = (
        CAR_POSITIONS.read(spark, data_dir)
        .filter(all_not_null("car_id", "ts") & CITY.contains(FIX))
        .groupBy(
            col("car_id").alias("near_car_id"),
            epoch_micros("ts").alias("time"),
            "lon",
            "lat",
        )
        .agg(F.min("seq").alias("fix_seq"))
    )
    nearest = join_nearest_recent(
        starts,
        car_positions.select("fix_seq", "near_car_id", "time", "lon", "lat"),
        CITY,
        seeker_id="trip_id",
        seeker=START,
        seeker_time="start_time",
        point=FIX,
        point_time="time",
        reach=micros(lookback),
        allowed=~col("near_car_id").eqNullSafe(col("car_id")),
    )
    return starts.join(nearest, "trip_id", "left").select(
        "trip_id", "nearest.fix_seq", "nearest.near_car_id", "km"
    )
