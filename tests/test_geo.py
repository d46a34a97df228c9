"""Tests for geospatial functions, routes, areas, regions and graphs, using cases that can be verified by hand."""

import random
from math import nan

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from milepost.functions.geo import (
    CITY,
    Box,
    Grid,
    Point,
    distance_km,
    heading,
    legacy_distance_km,
    legacy_heading,
)
from milepost.functions.registry import register_geofence
from milepost.operators.areas import join_areas, label_with_smallest_area
from milepost.operators.graphs import weighted_pagerank, shortest_paths
from milepost.operators.regions import label_regions
from milepost.operators.routes import count_route_cells
from milepost.sources.feeds import CAR_POSITIONS, GEO_AREAS
from tests.comparison import get_physical_plan

POINT = Point()
START = Point("lon1", "lat1")
END = Point("lon2", "lat2")
TRIP_SCHEMA = "lon1 float, lat1 float, lon2 float, lat2 float"


def test_city_grid_cell_ids_and_boundaries(spark):
    expected_cells = {
        (-73.9857, 40.7484): 50295,
        (-74.0493, 40.9994): 0,
        (-73.7007, 40.5006): 99999,
        (-74.0, 41.0): 35,
        (-74.0, 40.5): 100035,  # The south boundary falls in an extra grid row
        (
            -73.7,
            40.7484,
        ): None,  # Rounded to float32, the east and west bounds fall just outside the grid
        (-74.05, 40.7484): None,
        (nan, 40.75): None,
        (None, 40.75): None,
    }
    register_geofence(spark, "in_town", CITY)
    result = spark.createDataFrame(list(expected_cells), "lon float, lat float").select(
        when(CITY.contains(POINT), CITY.cell_id(POINT)), expr("in_town(lon, lat)")
    )
    assert result.collect() == [
        (cell, cell is not None) for cell in expected_cells.values()
    ]
    assert (CITY.columns, CITY.rows) == (250, 401)


@pytest.mark.parametrize("grid", [CITY, Grid(-1.0, 1.0, -0.5, 0.5, 0.25, 0.125)])
def test_cell_center_round_trips_to_cell_id(spark, grid):
    centers_df = spark.range(grid.cells).select("id", *grid.center("id"))
    assert centers_df.filter(
        grid.cell_id(Point("center_lon", "center_lat")) != col("id")
    ).isEmpty()


def test_point_on_east_boundary_does_not_wrap_to_next_row(spark):
    grid = Grid(0.0, 1.0, 0.0, 1.0, 0.25, 0.25)
    cell_df = spark.createDataFrame([(1.0, 0.9)], "lon float, lat float").select(
        grid.cell_id(POINT).alias("id")
    )
    assert cell_df.select(grid.cell_x("id"), grid.cell_y("id")).first() == (4, 0)


@pytest.mark.parametrize(
    "build",
    [
        lambda: Box(1, 0, 0, 1),
        lambda: Grid(0, 1, 0, 1, 0, 1),
        lambda: Grid(0, 90, 0, 90, 1e-4, 1e-4),
    ],
)
def test_rejects_invalid_boxes_and_grids(build):
    with pytest.raises(ValueError):
        build()


def test_distance_and_heading_with_current_and_legacy_formulas(spark):
    expected = {
        (-73.875, 40.75): (10.44019, 13.72460, 0, 359),
        (-74.0, 40.625): (13.78125, 13.78125, 90, 89),
        (-74.125, 40.75): (10.44019, 13.72460, 180, 179),
        (-74.0, 40.875): (13.78125, 13.78125, 270, 269),
        (-74.0, 40.75): (0.0, 0.0, None, 359),
    }
    df = spark.createDataFrame([(-74.0, 40.75, *end) for end in expected], TRIP_SCHEMA)
    distances = (
        F.round(formula(START, END), 5) for formula in (distance_km, legacy_distance_km)
    )
    assert df.select(
        *distances, heading(START, END), legacy_heading(START, END)
    ).collect() == list(expected.values())


@pytest.mark.parametrize(
    "start, end, cells, legacy_cells",
    [
        ((0, 0), (0, 0), {0}, {0}),
        ((3, 0), (0, 0), {0, 1, 2, 3}, {0, 1, 2, 3}),
        ((0, 2), (0, 0), {0, 250, 500}, {0, 250, 500}),
        ((0, 0), (2, 2), {0, 251, 502}, {0, 251, 502}),
        ((0, 2), (2, 0), {500, 251, 2}, {500, 252, 2}),
        ((0, 1), (1, 0), {250, 1}, {250, 2}),
    ],
)
def test_count_route_cells(spark, start, end, cells, legacy_cells):
    def get_cell_center(x: int, y: int) -> tuple[float, float]:
        return (
            CITY.west + (x + 0.5) * CITY.step_lon,
            CITY.north - (y + 0.5) * CITY.step_lat,
        )

    trips_df = spark.createDataFrame(
        [(*get_cell_center(*start), *get_cell_center(*end))] * 2, TRIP_SCHEMA
    )
    assert dict(
        count_route_cells(trips_df, START, END, CITY).collect()
    ) == dict.fromkeys(cells, 2)
    assert dict(
        count_route_cells(trips_df, START, END, CITY, legacy=True).collect()
    ) == dict.fromkeys(legacy_cells, 2)


@pytest.mark.parametrize("count", [0, 5000])
def test_map_side_area_lookup_matches_join_for_any_area_count(spark, odd_tables, count):
    positions_df = CAR_POSITIONS.read(spark, odd_tables)
    narrow_areas_df = spark.range(100, 100 + count).selectExpr(
        "id AS area_id",
        "-74.01D + id / 3e5 AS west",
        "west + id % 7 / 1e4 AS east",
        "40.7D south",
        "40.8D north",
    )
    areas_df = narrow_areas_df.unionByName(
        GEO_AREAS.read(spark, odd_tables).limit(count), allowMissingColumns=True
    )
    labelled_df = label_with_smallest_area(
        positions_df, areas_df, POINT, point_id="seq", labels=["area_id"]
    )
    smallest_area_id = expr("min(((east - west) * (north - south), area_id)).area_id")
    joined_df = (
        join_areas(positions_df, areas_df, POINT)
        .groupBy("seq")
        .agg(F.count("*"), smallest_area_id)
    )
    assert sorted(labelled_df.filter("areas > 0").collect()) == sorted(
        joined_df.collect()
    )
    assert (
        labelled_df.count() == positions_df.count()
        and "MapInArrow" in get_physical_plan(labelled_df)
    )


def test_regions_merge_across_tiles_without_wrapping_around_grid(spark):
    grid = Grid(0.0, 29.5, 0.5, 30.0, 1.0, 1.0)
    rng = random.Random(4)
    active_cells = {(x, y) for x in range(30) for y in range(30) if rng.random() < 0.4}

    expected = {}
    for origin in sorted(active_cells, key=lambda cell: cell[::-1]):
        frontier = [origin]
        for x, y in frontier:
            if (x, y) in active_cells and x + 30 * y not in expected:
                expected[x + 30 * y] = origin[0] + 30 * origin[1]
                frontier += [(x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]

    cells_df = spark.createDataFrame([(cell,) for cell in expected], "cell_id int")
    assert sorted(
        label_regions(cells_df, grid, first_tile=4, tile_growth=3).collect()
    ) == sorted(expected.items())


def test_weighted_pagerank_matches_power_iteration(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 1, 1), (1, 3, 2), (2, 0, 1), (4, 0, 5)]
    adjacency = np.zeros((5, 5))
    for source, target, weight in edges:
        adjacency[source, target] = weight
    adjacency[3] = 1
    scores = np.full(5, 0.2)
    for _ in range(8):
        scores = 0.3 / 5 + 0.7 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )

    edges_df = spark.createDataFrame(edges, "source int, target int, weight long")
    ranks_df = weighted_pagerank(edges_df, "weight", iterations=8, damping=0.7)
    assert dict(ranks_df.collect()) == pytest.approx(dict(enumerate(scores)), rel=1e-12)


def test_shortest_paths_follow_long_chains_and_prefer_fewer_hops(spark):
    chain_edges = [(node, node + 1, 1) for node in range(18)]
    extra_edges = [(0, 18, 19), (0, 3, 3), (5, 0, 1), (99, 0, 1)]
    edges_df = spark.createDataFrame(
        chain_edges + extra_edges, "source int, target int, seconds long"
    )
    paths_df = shortest_paths(
        edges_df, "seconds", spark.createDataFrame([(0,)], "node int")
    )
    assert sorted(paths_df.collect()) == [
        (node, node, node if node < 3 else node - 2) for node in range(19)
    ]
