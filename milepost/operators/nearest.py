"""Spatiotemporal nearest-neighbor join: match each query location and time to the nearest recent point."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, sequence, struct

from milepost.functions.columns import floor_div, union_all
from milepost.functions.geo import KM_PER_DEGREE, Box, Point, distance_km
from milepost.storage import materialize

_GROWTH = 4

# Grid cell size as a multiple of a query's search range, in time and on both spatial axes. A query then overlaps
# 2.4 cells on average. Larger cells barely reduce query replication and contain more points to filter out.
_CELL_SCALE = 3


def join_nearest_recent(
    queries: DataFrame,
    points: DataFrame,
    bbox: Box,
    *,
    seeker_id: str,
    seeker: Point,
    seeker_time: str,
    point: Point,
    point_time: str,
    reach: int,
    allowed: Column,
) -> DataFrame:
    """Return each unique `seeker_id` that has a candidate, with the `nearest` point as a struct and its distance `km`.

    Candidates are the `allowed` points with a time in `[seeker_time - reach, seeker_time]`, at any distance.
    Ties are broken by the sort order of the point's columns. All locations must lie within `bbox`, times must
    be integers, and the two DataFrames must not share column names.

    Each query searches only the grid cells within a small radius and stops if it finds a candidate in that radius.
    Unmatched queries are retried with larger radii, so each is compared with few points even at peak density.
    """
    points = materialize(points)
    peak_point_count = (
        points.groupBy(floor_div(point_time, reach))
        .count()
        .agg(F.max("count"))
        .first()[0]
        or 1
    )
    lon_scale = math.cos(math.radians(max(abs(bbox.south), abs(bbox.north))))
    extent = max(bbox.north - bbox.south, (bbox.east - bbox.west) * lon_scale, 1e-6)
    min_time = col(seeker_time) - reach
    bin_width = _CELL_SCALE * reach
    km = distance_km(point, seeker)

    def find_nearest_within(radius: float, df: DataFrame) -> DataFrame:
        """Return the nearest point for each query that has a candidate within `radius` degrees of latitude."""
        df = df.withColumn(
            "_stretch",
            _explode_range(
                floor_div(min_time, bin_width), floor_div(seeker_time, bin_width)
            ),
        )
        cell_cols = {"_stretch": floor_div(point_time, bin_width)}
        in_bounds = col(point_time).between(min_time, col(seeker_time))
        axes = {
            "_x": (seeker.lon, point.lon, radius / lon_scale),
            "_y": (seeker.lat, point.lat, radius),
        }
        for name, (query_coord, point_coord, margin) in axes.items():
            low = query_coord - margin
            high = query_coord + margin
            cell_size = _CELL_SCALE * 2 * margin
            df = df.withColumn(
                name, _explode_range(floor(low / cell_size), floor(high / cell_size))
            )
            cell_cols[name] = floor(point_coord / cell_size)
            # This bounding-box filter avoids the more expensive distance calculation for most points in a cell.
            in_bounds &= point_coord.between(low, high)
        in_radius = km <= 0.999 * radius * KM_PER_DEGREE
        # Force a sort-merge join. Spark estimates table sizes from the compressed source files and ignores query
        # replication, so it would otherwise broadcast a table that is far too large.
        nearest_df = (
            df.join(points.withColumns(cell_cols).hint("merge"), list(cell_cols))
            .filter(in_bounds & allowed & in_radius)
            .groupBy(seeker_id)
            .agg(
                F.min(
                    struct(km.alias("km"), struct(*points.columns).alias("nearest"))
                ).alias("best")
            )
        )
        return materialize(nearest_df.select(seeker_id, "best.*"))

    matched_dfs = []
    # Start one level finer than the spacing of uniformly distributed points, since real points are clustered.
    finest_level = math.ceil(math.log(peak_point_count, _GROWTH**2)) + 1
    for level in range(finest_level, 0, -1):
        matched_dfs.append(find_nearest_within(1.01 * extent / _GROWTH**level, queries))
        queries = materialize(
            queries.join(matched_dfs[-1].hint("merge"), seeker_id, "left_anti")
        )
    # The final radius covers the entire bounding box from any query location.
    return union_all(
        *matched_dfs,
        find_nearest_within(2 * max(extent, bbox.east - bbox.west), queries),
    )


def _explode_range(first: Column, last: Column) -> Column:
    """Generate one row for each integer from `first` to `last`, inclusive."""
    return explode(sequence(first, last))
