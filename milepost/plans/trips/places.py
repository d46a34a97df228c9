"""Counts of trip starts, ends and route crossings per grid cell."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.clock import epoch_micros, micros
from milepost.functions.columns import all_not_null, floor_div
from milepost.functions.geo import CITY, Grid
from milepost.functions.measures import count
from milepost.operators.routes import count_route_cells
from milepost.operators.windows import group_by_window
from milepost.plans.trips.selection import (
    COORDINATES,
    END,
    START,
    deduplicate_trips,
    filter_within_geofence,
)
from milepost.sinks.tables import KeyedTable
from milepost.sources.feeds import TRIPS
from milepost.streaming.job import ROWS, MicroBatch, StreamJob
from milepost.streaming.keyed import update_totals
from milepost.streaming.periods import PERIOD
from milepost.streaming.replay import replay


def grid_heatmap(spark: SparkSession, data_dir: str, grid: Grid = CITY) -> DataFrame:
    """Return the number of trip starts and ends per grid cell, with the cell's centre coordinates."""
    is_start = col("kind") == "start"
    return (
        _explode_endpoints(
            _assign_grid_cells(TRIPS.read(spark, data_dir), grid).dropDuplicates(
                ["trip_id"]
            )
        )
        .groupBy("cell_id")
        .agg(
            *grid.center("cell_id"),
            count_if(is_start).alias("starts"),
            count_if(~is_start).alias("ends"),
        )
    )


def start_popular_places(
    job: StreamJob,
    trips: DataFrame,
    grid: Grid = CITY,
    *,
    min_trips: int = 2,
    size: timedelta = timedelta(minutes=15),
    slide: timedelta = timedelta(minutes=5),
) -> StreamingQuery:
    """Upsert the cells with at least `min_trips` starts, or at least `min_trips` ends, in a sliding window."""
    key_columns = ["window_start", "cell_id", "kind"]

    def upsert_popular_cells(batch: MicroBatch) -> None:
        endpoints = _explode_endpoints(batch.rows)
        batch_counts = group_by_window(
            endpoints,
            ["cell_id", "kind"],
            "ts",
            {"trips": F.count("*")},
            size=size,
            slide=slide,
        )
        batch_counts = batch_counts.withColumn(
            PERIOD, floor_div(epoch_micros("window_start"), micros(slide))
        )
        total_counts = update_totals(
            batch, batch_counts, [PERIOD, *key_columns], {"trips": count()}
        )
        popular_cells = total_counts.filter(col("trips") >= min_trips).select(
            *key_columns, "trips", *grid.center("cell_id")
        )
        KeyedTable(batch.output / ROWS, key_columns, sort_by="window_start").upsert(
            popular_cells, batch.number
        )

    return job.each_batch(
        _assign_grid_cells(trips, grid).dropDuplicates(["trip_id"]),
        upsert_popular_cells,
    )


def popular_places(spark: SparkSession, data_dir: str, batches: int = 1) -> DataFrame:
    """Return the cells where multiple trips start or end within a 15-minute window."""
    return replay(spark, data_dir, [TRIPS], start_popular_places, batches).result()


def route_traffic(
    spark: SparkSession, data_dir: str, grid: Grid = CITY, legacy: bool = False
) -> DataFrame:
    """Count the trips crossing each cell, assuming straight-line routes."""
    trips = deduplicate_trips(
        filter_within_geofence(TRIPS.read(spark, data_dir), grid), *COORDINATES
    )
    return count_route_cells(trips, START, END, grid, legacy)


def route_traffic_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute route traffic with the legacy grid traversal, which overshoots after a diagonal step north-east."""
    return route_traffic(spark, data_dir, legacy=True)


def _assign_grid_cells(trips: DataFrame, grid: Grid) -> DataFrame:
    """Return each trip's timestamps and start and end cell IDs, which are null for endpoints outside the grid."""
    start_cell, end_cell = (
        when(grid.contains(point), grid.cell_id(point)) for point in (START, END)
    )
    return trips.select(
        "trip_id",
        "start_ts",
        "end_ts",
        start_cell.alias("start_cell"),
        end_cell.alias("end_cell"),
    )


def _explode_endpoints(trips_with_cells: DataFrame) -> DataFrame:
    endpoints = trips_with_cells.selectExpr(
        "stack(2, 'start', start_ts, start_cell, 'end', end_ts, end_cell) AS (kind, ts, cell_id)"
    )
    return endpoints.filter(all_not_null("cell_id"))
