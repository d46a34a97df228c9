"""Trip filtering and deduplication. The trip feed contains exact duplicate rows, so most jobs deduplicate it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.clock import epoch_micros
from milepost.functions.columns import ColumnOrName, alias_columns
from milepost.functions.geo import CITY, Box, Point
from milepost.sources.feeds import DELIVERY_COLUMN, TRIPS
from milepost.streaming.job import StreamJob
from milepost.streaming.replay import replay

START = Point("start_lon", "start_lat")
END = Point("end_lon", "end_lat")
COORDINATES = ("start_lon", "start_lat", "end_lon", "end_lat")


def filter_within_geofence(trips: DataFrame, fence: Box = CITY) -> DataFrame:
    """Return the trips that start and end inside the geofence. The predicates are pushed down to the scan."""
    return trips.filter(fence.contains(START) & fence.contains(END))


def deduplicate_trips(
    trips: DataFrame, *columns: str, **derived_columns: ColumnOrName
) -> DataFrame:
    """Return one row per `trip_id`. The given columns are projected first to reduce shuffle size."""
    return trips.select(
        "trip_id", *columns, *alias_columns(derived_columns)
    ).dropDuplicates(["trip_id"])


def duration_micros() -> Column:
    return epoch_micros("end_ts") - epoch_micros("start_ts")


def duration_seconds() -> Column:
    return duration_micros() / 1_000_000


def start_trip_cleansing(
    job: StreamJob, trips: DataFrame, fence: Box = CITY
) -> StreamingQuery:
    """Append the trips within the geofence, which also filters out those with invalid coordinates."""
    return job.append(filter_within_geofence(trips, fence).drop(DELIVERY_COLUMN))


def geofence_filter(spark: SparkSession, data_dir: str, batches: int = 1) -> DataFrame:
    """Return the streamed trips that start and end in the city, including duplicates."""
    return replay(spark, data_dir, [TRIPS], start_trip_cleansing, batches).result()
