"""Spatial joins between points and bounding boxes.

An area is a row with the inclusive bounds `west`, `east`, `south` and `north`. Areas may overlap. An area
with missing, infinite or inverted bounds matches no points.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    log,
    sequence,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from milepost.functions.columns import is_finite
from milepost.functions.geo import Point
from milepost.operators.lifecycle import BatchFunction, map_with_resource
from milepost.storage import open_in_task, create_scratch_folder

BOUNDS = ("west", "east", "south", "north")

_SMALLEST_TILE_DEGREES = 2.0**-10
_TILE_GROWTH = 4


def area_contains(point: Point) -> Column:
    """Return whether the point lies within the row's bounds."""
    return point.lon.between(col("west"), col("east")) & point.lat.between(
        col("south"), col("north")
    )


def join_areas(points: DataFrame, areas: DataFrame, point: Point) -> DataFrame:
    """Join each point to every area that contains it, keeping the columns of both.

    This is an equi-join on map tiles. Each area is covered by a few tiles of about its own size, and each
    point is exploded to one tile per tile size in use, of which there are at most ten.
    """
    west, east, south, north = (_clamp_degrees(col(bound)) for bound in BOUNDS)
    extent = greatest(east - west, north - south, lit(_SMALLEST_TILE_DEGREES))
    level = floor(log(float(_TILE_GROWTH), extent / _SMALLEST_TILE_DEGREES))
    sized_areas = _filter_valid_areas(areas).withColumn(
        "_tile_size", F.pow(lit(_TILE_GROWTH), level) * _SMALLEST_TILE_DEGREES
    )
    tile_sizes = sized_areas.agg(collect_set("_tile_size")).first()[0]

    def to_tile(degrees: Column) -> Column:
        return floor(degrees / col("_tile_size"))

    area_tiles = sized_areas.withColumn(
        "_tile_x", explode(sequence(to_tile(west), to_tile(east)))
    ).withColumn("_tile_y", explode(sequence(to_tile(south), to_tile(north))))
    point_tiles = (
        points.filter(is_finite(point.lon) & is_finite(point.lat))
        .withColumn("_tile_size", explode(lit(tile_sizes).cast("array<double>")))
        .withColumns(
            {
                "_tile_x": to_tile(_clamp_degrees(point.lon)),
                "_tile_y": to_tile(_clamp_degrees(point.lat)),
            }
        )
    )
    join_keys = ["_tile_size", "_tile_x", "_tile_y"]
    return (
        point_tiles.join(area_tiles, join_keys)
        .filter(area_contains(point))
        .drop(*join_keys)
    )


def label_with_smallest_area(
    points: DataFrame,
    areas: DataFrame,
    point: Point,
    *,
    point_id: str,
    labels: Sequence[str]
) -> DataFrame:
    """Return each point's `point_id`, the number of `areas` containing it, and the `labels` of the smallest one.

    Ties on size go to the area whose labels sort first. Points are not shuffled: each task loads its own area
    lookup from shared storage. Use `join_areas` if the areas don't fit in a task's memory.
    """
    size = (col("east") - col("west")) * (col("north") - col("south"))
    areas_path = (create_scratch_folder(points.sparkSession) / "areas").qualified()
    _filter_valid_areas(areas).select(
        size.alias("_size"), *labels, *BOUNDS
    ).write.parquet(areas_path)

    @contextmanager
    def open_lookup(task_context: TaskContext) -> Iterator[BatchFunction]:
        area_lookup = _AreaLookup(areas_path, labels)
        try:
            yield area_lookup.label
        finally:
            area_lookup.close()

    fields = [
        points.schema[point_id],
        StructField("areas", IntegerType()),
        *areas.select(*labels).schema,
    ]
    coordinates = points.select(
        point_id, point.lon.alias("lon"), point.lat.alias("lat")
    )
    return map_with_resource(coordinates, open_lookup, StructType(fields).toNullable())


class _AreaLookup:
    """In-memory area lookup, sorted by descending size so that a point's last match is the smallest."""

    def __init__(self, folder: str, labels: Sequence[str]):
        file_system, path = open_in_task(folder)
        areas = pq.read_table(
            path, filesystem=file_system, partitioning=None, use_threads=False
        )
        areas = areas.sort_by([(name, "descending") for name in ("_size", *labels)])
        self._boxes = np.column_stack([areas[bound].to_numpy() for bound in BOUNDS])
        self._labels = {label: areas[label].combine_chunks() for label in labels}

    def label(self, points: pa.RecordBatch) -> pa.RecordBatch:
        lon, lat = (
            points[name].to_numpy(zero_copy_only=False) for name in ("lon", "lat")
        )
        lon_order = np.argsort(lon)
        lon, lat = lon[lon_order], lat[lon_order]
        match_counts = np.zeros(len(points), dtype=np.int32)
        smallest_area_idx = np.zeros(len(points), dtype=np.int32)
        for area_idx, (west, east, south, north) in enumerate(self._boxes):
            lon_slice = slice(
                lon.searchsorted(west, "left"), lon.searchsorted(east, "right")
            )
            matched_idx = lon_order[lon_slice][
                (lat[lon_slice] >= south) & (lat[lon_slice] <= north)
            ]
            match_counts[matched_idx] += 1
            smallest_area_idx[matched_idx] = area_idx
        label_idx = pa.array(smallest_area_idx, mask=match_counts == 0)
        labels = {
            label: values.take(label_idx) for label, values in self._labels.items()
        }
        return pa.record_batch(
            {points.column_names[0]: points[0], "areas": match_counts, **labels}
        )

    def close(self) -> None:
        del self._boxes, self._labels


def _filter_valid_areas(areas: DataFrame) -> DataFrame:
    has_finite_bounds = forall(array(*BOUNDS), is_finite)
    return areas.filter(
        has_finite_bounds
        & (col("west") <= col("east"))
        & (col("south") <= col("north"))
    )


def _clamp_degrees(degrees: Column) -> Column:
    """Clamp to [-180, 180] so that out-of-range coordinates fall into the edge tiles."""
    return least(greatest(degrees, lit(-180.0)), lit(180.0))
