"""Column expressions for geofences, grid cells, distances and headings.

Coordinates are single-precision degrees, widened to double before any arithmetic. Calculations use a planar
approximation, which is accurate at city scale.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    degrees,
    floor,
    lit,
    nanvl,
    pmod,
    radians,
    sqrt,
    when,
)

from milepost.functions.columns import ColumnOrName, column, floor_div

KM_PER_DEGREE = 110.25


@dataclass(frozen=True)
class Point:
    """The longitude and latitude column names of a point."""

    lon_column: str = "lon"
    lat_column: str = "lat"

    @property
    def lon(self) -> Column:
        return col(self.lon_column).cast("float").cast("double")

    @property
    def lat(self) -> Column:
        return col(self.lat_column).cast("float").cast("double")


@dataclass(frozen=True)
class Box:
    """A bounding-box geofence with inclusive bounds."""

    west: float
    east: float
    south: float
    north: float

    def __post_init__(self) -> None:
        if not (self.west <= self.east and self.south <= self.north):
            raise ValueError(f"{self} is empty")

    def contains(self, point: Point) -> Column:
        """Return true inside the box, false outside it or for NaN, and null or false for a null coordinate."""
        return point.lon.between(self.west, self.east) & point.lat.between(
            self.south, self.north
        )


@dataclass(frozen=True)
class Grid(Box):
    """A bounding box divided into uniform cells, numbered in row-major order from the north-west corner.

    A point on the east or south edge may fall into an extra column or row just outside the box.
    Cells are defined only for points that the box contains.
    """

    step_lon: float
    step_lat: float

    def __post_init__(self) -> None:
        super().__post_init__()
        if not (self.step_lon > 0 and self.step_lat > 0):
            raise ValueError("the steps of a grid must be positive")
        if self.cells >= 2**31:
            raise ValueError(f"{self.cells} cells are too many for 32-bit cell ids")

    @property
    def columns(self) -> int:
        return (
            math.floor((_floor_to_float32(self.east) - self.west) / self.step_lon) + 1
        )

    @property
    def rows(self) -> int:
        return (
            math.floor((self.north + _floor_to_float32(-self.south)) / self.step_lat)
            + 1
        )

    @property
    def cells(self) -> int:
        return self.columns * self.rows

    def x(self, point: Point) -> Column:
        return floor((point.lon - self.west) / self.step_lon).cast("int")

    def y(self, point: Point) -> Column:
        return floor((self.north - point.lat) / self.step_lat).cast("int")

    def cell_id(self, point: Point) -> Column:
        return self.x(point) + self.columns * self.y(point)

    def block_id(self, point: Point, block_size: int) -> Column:
        """Return the row-major ID of the block of `block_size` by `block_size` cells that contains the point."""
        blocks_per_row = math.ceil(self.columns / block_size)
        return (
            floor(self.x(point) / block_size)
            + blocks_per_row * floor(self.y(point) / block_size)
        ).cast("int")

    def cell_x(self, cell_id: ColumnOrName) -> Column:
        return column(cell_id) % self.columns

    def cell_y(self, cell_id: ColumnOrName) -> Column:
        return floor_div(cell_id, self.columns).cast("int")

    def center(self, cell_id: ColumnOrName) -> list[Column]:
        """Return the cell's center as single-precision `center_lon` and `center_lat` columns."""
        lon = self.west + self.cell_x(cell_id) * self.step_lon + self.step_lon / 2
        lat = self.north - self.cell_y(cell_id) * self.step_lat - self.step_lat / 2
        return [
            lon.cast("float").alias("center_lon"),
            lat.cast("float").alias("center_lat"),
        ]


def _floor_to_float32(bound: float) -> float:
    """Return the largest float32 value less than or equal to `bound`."""
    nearest = np.float32(bound)
    return float(
        nearest
        if float(nearest) <= bound
        else np.nextafter(nearest, np.float32("-inf"))
    )


WORLD = Box(west=-180.0, east=180.0, south=-90.0, north=90.0)

# New York City, in cells of about 120 by 140 metres.
CITY = Grid(
    west=-74.05, east=-73.7, south=40.5, north=41.0, step_lon=0.0014, step_lat=0.00125
)


def distance_km(start: Point, end: Point) -> Column:
    """Return the equirectangular distance, scaling longitude at the latitude of `end`."""
    return _length_km(
        (end.lon - start.lon) * cos(radians(end.lat)), end.lat - start.lat
    )


def legacy_distance_km(start: Point, end: Point) -> Column:
    """Return the distance using the legacy formula, for comparison with historical results.

    The formula subtracts in single precision and passes degrees instead of radians to the cosine, so it
    overestimates east-west distances in New York by about a third.
    """
    delta_lon = (end.lon.cast("float") - start.lon.cast("float")).cast("double")
    delta_lat = (end.lat.cast("float") - start.lat.cast("float")).cast("double")
    return _length_km(delta_lon * cos(end.lat), delta_lat)


def heading(start: Point, end: Point) -> Column:
    """Return the heading in integer degrees clockwise from east (0 to 359), or null for identical points."""
    angle = _angle(start, end, cos(radians(start.lat)))
    return when(~_is_same_point(start, end), pmod(floor(-angle), lit(360)).cast("int"))


def legacy_heading(start: Point, end: Point) -> Column:
    """Return the heading using the legacy formula, for comparison with historical results.

    Like `legacy_distance_km`, it passes degrees to the cosine. In New York, east and stationary are 359,
    south is 89, west is 179 and north is 269.
    """
    angle = _angle(start, end, cos(start.lat))
    return when(_is_same_point(start, end), 359).otherwise(angle.cast("int") + 179)


def _length_km(dx: Column, dy: Column) -> Column:
    return KM_PER_DEGREE * sqrt(dy * dy + dx * dx)


def _angle(start: Point, end: Point, lon_scale: Column) -> Column:
    """Return the angle in degrees counter-clockwise from the scaled longitude axis, or null for NaN coordinates."""
    angle = degrees(atan2(end.lat - start.lat, (end.lon - start.lon) * lon_scale))
    return nanvl(angle, lit(None))


def _is_same_point(start: Point, end: Point) -> Column:
    return (start.lon == end.lon) & (start.lat == end.lat)
