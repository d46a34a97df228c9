"""The trip archive, a Parquet table partitioned by day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from milepost.plans.trips.selection import deduplicate_trips
from milepost.sinks.tables import PlainTable
from milepost.sources.feeds import DELIVERY_COLUMN, TRIPS
from milepost.storage import SharedPath, create_scratch_folder


def archive_trips(trips: DataFrame, folder: str) -> DataFrame:
    """Overwrite the archive in `folder` with deduplicated trips, partitioned by UTC start date, and read it back."""
    columns = [
        name for name in trips.columns if name not in ("trip_id", DELIVERY_COLUMN)
    ]
    trips_with_day = deduplicate_trips(trips, *columns).select(
        "trip_id", col("start_ts").cast("date").alias("start_day"), *columns
    )
    archive = PlainTable(SharedPath(trips.sparkSession, folder), ["start_day"])
    archive.replace(trips_with_day)
    return archive.read()


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored trips to a new archive and read them back."""
    return archive_trips(TRIPS.read(spark, data_dir), create_scratch_folder(spark).uri)
