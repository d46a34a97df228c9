"""Tests that check reports on small inputs against hand-calculated results."""

from datetime import datetime, timedelta

import pytest
from pytest import approx

from milepost.plans import get_reports
from milepost.sources.feeds import (
    CAR_MARKS,
    CAR_POSITIONS,
    CAR_READINGS,
    GEO_AREAS,
    REGULAR_ORDERS,
    TEXT_LINES,
    TRIPS,
    VIP_ORDERS,
    WORD_LINES,
)
from tests.odd_tables import EPOCH, write_tables

# Three points at the same longitude, 1/64 degree of latitude apart. SOUTH is in grid column 35, row 187.
SOUTH, MIDDLE, NORTH = ((-74.0, 40.75 + step / 64) for step in (1, 2, 3))
SOUTH_CELL = 35 + 250 * 187
STEP_KM = 110.25 / 64


def at(seconds: float) -> datetime:
    return EPOCH + timedelta(seconds=seconds)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a report and returns its sorted rows.

    Rows in `tables` are prefixed with a 1-based ID and delivery 0. Pass `complete_tables` instead to use rows as is.
    """

    def run_report(
        name: str, tables: dict, complete_tables: dict | None = None
    ) -> list[tuple]:
        tables_with_ids = {
            feed: [(seq, 0, *row) for seq, row in enumerate(rows, 1)]
            for feed, rows in tables.items()
        }
        return sorted(
            get_reports()[name](
                spark, write_tables(tmp_path, complete_tables or tables_with_ids)
            ).collect()
        )

    return run_report


def test_block_flows(report):
    trips = [(7, at(0), at(seconds), *SOUTH, *NORTH) for seconds in (100, 300, 0)] + [
        (7, at(9), None, *NORTH, *SOUTH)
    ]
    south_block = 3 + 25 * 18
    north_block = 3 + 25 * 16
    assert report("block_flows", {TRIPS: trips}) == [
        (north_block, south_block, 1, 2 * STEP_KM, None),
        (south_block, north_block, 3, 2 * STEP_KM, 200),
    ]


def test_cell_speed_map(report):
    positions = [
        (7, at(10), *SOUTH),
        (7, at(20), *SOUTH),
        (7, at(30), *SOUTH),
        (8, at(10), *SOUTH),
    ]
    speeds = {8000: 10, 9000: 20, 9500: 255, 18_000: 50, 27_999: 99, 30_001: 99}
    readings = [(7, speed, None, time_ms) for time_ms, speed in speeds.items()]
    assert report(
        "cell_speed_map", {CAR_POSITIONS: positions, CAR_READINGS: readings}
    ) == [(SOUTH_CELL, 2, 35, 50)]


def test_trip_detour(report):
    positions = [
        (7, at(0), *SOUTH),
        (7, at(2), *MIDDLE),
        (7, at(1), *NORTH),
        (7, at(3), *SOUTH),
        (8, at(1), *SOUTH),
    ]
    trips = [(7, at(0), at(end), *SOUTH, *SOUTH) for end in (2, 3, 0)]
    assert report("trip_detour", {TRIPS: trips, CAR_POSITIONS: positions}) == [
        (1, 3, approx(3 * STEP_KM), approx(STEP_KM), approx(3)),
        (2, 4, approx(4 * STEP_KM), 0, None),
    ]


def test_mark_violations(report):
    readings = [(7, None, None, time_ms) for time_ms in (100, 500, 501, 450)] + [
        (8, None, None, 0)
    ]
    marks = [(1, 7, 500), (3, 7, 300)]
    violations = report("mark_violations", {CAR_READINGS: readings, CAR_MARKS: marks})
    assert violations == [(2, 7, 500, 500, 0), (4, 7, 450, 500, 50)]


def test_popular_places(report):
    trips = [(7, at(60 * minute), None, *SOUTH, *SOUTH) for minute in (1, 9, 24)]
    cell_center = approx(-74.0003), approx(40.765625)
    expected = [
        (at(60 * minute), SOUTH_CELL, "start", 2, *cell_center) for minute in (-5, 0)
    ]
    assert report("popular_places", {TRIPS: trips}) == expected


def test_hourly_top_words(report):
    lines = [
        (at(3600), "late"),
        (at(0), "k j i h g f e d c b a"),
        (at(3599), "K!"),
        (None, "a a a"),
    ]
    first_hour = [
        (at(0), rank, word, 1 + (word == "k"))
        for rank, word in enumerate("kabcdefghi", 1)
    ]
    assert report("hourly_top_words", {TEXT_LINES: lines}) == [
        *first_hour,
        (at(3600), 1, "late", 1),
    ]


def test_top_price_upsert(report):
    regular = [
        (None, "lamp", 70, "Ann"),
        (None, "lamp", 70, "Bo"),
        (None, "rug", 69, "Cy"),
        (None, None, 999, "Di"),
    ]
    vip = [(None, "lamp", 100, "Ed"), (None, "rug", 100, None)]
    assert report("top_price_upsert", {REGULAR_ORDERS: regular, VIP_ORDERS: vip}) == [
        ("lamp", "regular", 1, 70, 5600, "Ann"),
        ("rug", "vip", 2, 100, 5600, None),
    ]


def test_area_visits(report):
    track = [
        (0, SOUTH),
        (600, MIDDLE),
        (1201, SOUTH),
        (1202, NORTH),
        (1203, SOUTH),
        (1204, (0.0, 0.0)),
        (1205, SOUTH),
    ]
    positions = [
        (seq, 0, 7, at(seconds), *coords)
        for seq, (seconds, coords) in enumerate(track, 1)
    ]
    areas = [(9, "south", -74.0, -74.0, SOUTH[1], MIDDLE[1], None, None)]
    assert report(
        "area_visits_job", {}, {CAR_POSITIONS: positions, GEO_AREAS: areas}
    ) == [
        (9, 7, 1, at(0), at(600), 600, 2),
        (9, 7, 3, at(1201), at(1201), 0, 1),
        (9, 7, 5, at(1203), at(1205), 2, 2),
    ]


def test_nearest_car(report):
    positions = [
        (7, at(50), *SOUTH),
        (8, at(39), *SOUTH),
        (9, at(40), *NORTH),
        (8, at(100), *NORTH),
        (8, at(101), *SOUTH),
    ]
    trips = [
        (car_id, at(seconds), None, *SOUTH, *SOUTH)
        for car_id, seconds in ((7, 100), (None, 100), (7, 999))
    ]
    assert report("nearest_car", {TRIPS: trips, CAR_POSITIONS: positions}) == [
        (1, 3, 9, 2 * STEP_KM),
        (2, 1, 7, 0),
        (3, None, None, None),
    ]


def test_fleet_status(report):
    positions = [
        (7, at(5), *NORTH),
        (7, at(5), *SOUTH),
        (7, at(4), *NORTH),
        (7, at(6), 0.0, 0.0),
    ]
    readings = [(8, 30, None, 2000), (8, 255, None, 3000), (8, 40, None, 1000)]
    assert report(
        "fleet_status_job", {CAR_POSITIONS: positions, CAR_READINGS: readings}
    ) == [
        (7, 2, at(5), *SOUTH, SOUTH_CELL, None, None, None),
        (8, None, None, None, None, None, 1, 2000, 30),
    ]


def test_word_count_preserves_leading_byte_order_mark(report):
    lines = list(enumerate(["﻿a", "a", "﻿a"]))
    assert report("batch_word_count_job", {}, {WORD_LINES: lines}) == [
        ("a", 1),
        ("﻿a", 2),
    ]
