"""A live table of each car's latest position and speed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.columns import all_not_null, union_all
from milepost.functions.geo import CITY, WORLD, Grid
from milepost.plans.positions.density import FIX
from milepost.plans.positions.tracks import has_valid_coordinates
from milepost.plans.telemetry.ingest import has_valid_speed
from milepost.sources.feeds import CAR_POSITIONS, CAR_READINGS
from milepost.streaming.job import StreamJob
from milepost.streaming.replay import replay


def start_fleet_status(
    job: StreamJob, fixes: DataFrame, readings: DataFrame, grid: Grid = CITY
) -> StreamingQuery:
    """Upsert each car's latest position, grid cell and speed. A late row never overwrites a newer one."""
    fixes = fixes.filter(
        all_not_null("car_id", "ts") & WORLD.contains(FIX) & has_valid_coordinates()
    )
    readings = readings.filter(all_not_null("car_id", "ts_ms") & has_valid_speed())
    events = union_all(
        fixes.selectExpr("car_id", "struct(ts, seq AS fix_seq, lon, lat) AS fix"),
        readings.selectExpr(
            "car_id", "struct(ts_ms, seq AS reading_seq, speed) AS reading"
        ),
    )
    status = (
        events.groupBy("car_id")
        .agg(F.max("fix").alias("fix"), F.max("reading").alias("reading"))
        .select("car_id", "fix.*", "reading.*")
        .withColumn("cell_id", when(grid.contains(FIX), grid.cell_id(FIX)))
    )
    columns = (
        "car_id",
        "fix_seq",
        "ts",
        "lon",
        "lat",
        "cell_id",
        "reading_seq",
        "ts_ms",
        "speed",
    )
    return job.upsert(status.select(*columns), ["car_id"])


def fleet_status_job(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    """Return each car's last known position and speed after a run that is stopped halfway and resumed."""
    return replay(
        spark, data_dir, [CAR_POSITIONS, CAR_READINGS], start_fleet_status, batches
    ).result()
