"""Rasterize straight-line routes onto a grid."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from milepost.functions.geo import Grid, Point

# A line that passes within this many grid rows of a cell's corner steps diagonally through it.
CORNER_TOLERANCE = 0.05
# Added to a route's width in grid columns to avoid division by zero in the slope of a vertical route.
WIDTH_PADDING = 1e-8


def count_route_cells(
    trips: DataFrame, start: Point, end: Point, grid: Grid, legacy: bool = False
) -> DataFrame:
    """Count the `trips` whose straight-line route crosses each `cell_id`, including both endpoint cells.

    Trips with an endpoint outside the grid are dropped. Each distinct route is traversed once, and each
    task pre-aggregates its cell counts, which avoids shuffling a row per trip and cell.

    With `legacy`, a diagonal step to the north-east advances one extra column. Such routes can skip
    cells, including their endpoint; the option exists for comparison with results computed that way.
    """
    start_cell, end_cell = (
        struct(grid.x(point).alias("x"), grid.y(point).alias("y"))
        for point in (start, end)
    )
    endpoints = trips.filter(grid.contains(start) & grid.contains(end)).select(
        start_cell.alias("a"), end_cell.alias("b")
    )
    is_westbound = col("b.x") < col("a.x")
    west_cell = when(is_westbound, col("b")).otherwise(col("a"))
    east_cell = when(is_westbound, col("a")).otherwise(col("b"))
    routes = endpoints.groupBy(
        west_cell["x"].alias("x0"),
        west_cell["y"].alias("y0"),
        east_cell["x"].alias("x1"),
        east_cell["y"].alias("y1"),
    ).agg(count("*").alias("trips"))
    num_columns = grid.columns

    def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            visits = pa.Table.from_batches(
                pa.record_batch({"cell_id": x + num_columns * y, "trips": trip_counts})
                for x, y, trip_counts in _traverse_routes(batch, legacy)
            )
            sums = visits.group_by("cell_id", use_threads=False).aggregate(
                [("trips", "sum")]
            )
            yield from sums.to_batches()

    partial_sums = routes.mapInArrow(count_cells, "cell_id int, trips_sum long")
    return partial_sums.groupBy("cell_id").agg(F.sum("trips_sum").alias("trips"))


def _traverse_routes(
    routes: pa.RecordBatch, legacy: bool
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Traverse all routes west to east, yielding the x, y and trip counts of the active routes at each step."""
    x0, y0, x1, y1, trip_counts = (values.to_numpy() for values in routes.columns)
    slope = (y1 - y0) / (x1 - x0 + WIDTH_PADDING)
    sign = np.where(slope > 0, 1, -1).astype(np.int32)
    x, y = x0, y0
    while len(x):
        yield x, y, trip_counts
        is_active = (x < x1) | (y != y1)
        x, y, x0, y0, x1, y1, slope, sign, trip_counts = (
            values[is_active]
            for values in (x, y, x0, y0, x1, y1, slope, sign, trip_counts)
        )
        # The y coordinate where the line exits the current column, shifted so that the next corner is at y.
        exit_y = (x - x0 + 0.5) * slope + y0 - 0.5 * sign
        at_corner = (exit_y > y - CORNER_TOLERANCE) & (exit_y < y + CORNER_TOLERANCE)
        before_corner = sign * exit_y < sign * y
        x = x + (at_corner | before_corner) + (at_corner & (sign < 0) & legacy)
        y = y + sign * (at_corner | ~before_corner)
