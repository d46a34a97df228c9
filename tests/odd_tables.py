"""Small edge-case tables that are far dirtier than real data. All values, including malformed text, are synthetic.

Keys are skewed: one hot key of each type holds about half of the rows. The data includes ties, boundary values,
microsecond timestamps in New York's daylight saving gap, and non-contiguous delivery numbers that start below zero.
"""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milepost.sources import feeds
from milepost.sources.feeds import Feed

EPOCH = datetime(1970, 1, 1)
START_TIME = datetime(2025, 3, 9, 1, 55)
START_TIME_MS = (START_TIME - EPOCH) // timedelta(milliseconds=1)
DELIVERIES = (-1, 2, 10)

ACCENTED = ["caf\N{LATIN SMALL LETTER E WITH ACUTE}", "cafe\N{COMBINING ACUTE ACCENT}"]
NAMES = [
    "",
    " a",
    "a ",
    "A",
    "null",
    "\\N",
    'say "hi", ok',
    "two\nlines\r\n",
    *ACCENTED,
    "小明",
    "x" * 3000,
    None,
]
WORDS = [
    "The",
    "don't",
    "a_b",
    "42",
    "İx",
    "\N{KELVIN SIGN}elvin",
    *ACCENTED,
    "слово",
    "云潮",
    "😀",
    "a\xa0b",
    "--",
]
CSV_LINES = [
    "",
    " ",
    "a ",
    '"a"',
    '""',
    '""""',
    '"a,b"',
    "a,b",
    'a"b',
    '"a',
    '"a"b"',
    "#",
    "\\",
    "null",
    "a\nb",
]
CSV_LINES = ["\ufeffa", "\uffffNULL", *CSV_LINES]
TELEMETRY_LINES = [
    "1,50,10.5,1741485300000",
    "007,-0,0,0",
    "999999999999999999,100,999999999999999.123456789,9999999999999",
    "1,101,1,1",
    "1,-5,1,1",
    "1,9999999999,1,1",
    "1,5,1.,1",
    "1,5,1e3,1",
    "1,5,NaN,1",
    "１,5,1,1",
    "1, 5,1,1",
    "1,5,1,1\n",
    "1,5,1,",
    "1,5,1,1,",
    "1;5;1;1",
    "car_id,speed,distance,ts_ms",
    "",
]
INVALID_POINTS = [
    (None, 40.7),
    (-74.0, None),
    (nan, 40.7),
    (-74.0, inf),
    (0.0, 0.0),
    (40.7, -74.0),
    (200.0, 95.0),
]
BOUNDARY_POINTS = [
    (-73.7, 40.7),
    (-74.05, 40.7),
    (-74.0, 40.5),
    (-74.0, 41.0),
    (-73.70001, 40.75),
    (-74.04999, 40.75),
]
AREAS = [
    (1, "city", -74.05, -73.7, 40.5, 41.0, 0.0014, 0.00125),
    (2, "west", -74.125, -74.0, 40.5, 40.75, 0.01, 0.01),
    (3, "east", -74.0, -73.875, 40.5, 40.75, 0.01, 0.01),
    (4, None, -74.0, -73.875, 40.5, 40.75, None, 0.01),
    (5, "world", -180.0, 180.0, -90.0, 90.0, 360.0, 0.000001),
    (6, "beyond", -1e300, 1e300, -1e300, 1e300, 1.0, 1.0),
    (7, "point", -74.0, -74.0, 41.0, 41.0, 0.1, 0.1),
    (8, "swapped", -73.0, -75.0, 40.0, 41.0, 0.1, 0.1),
    (9, "open", None, -73.0, 40.0, 41.0, 0.1, 0.1),
    (10, "endless", -75.0, inf, 40.0, 41.0, 0.1, 0.1),
    (11, "tiny", -74.001, -73.998, 40.749, 40.752, 0.0, 0.001),
]


def write_rows(path: Path, feed: Feed, rows: Sequence[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(feed.schema))
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    # Parquet min/max statistics exclude NaN, so DuckDB could wrongly optimize away a range filter.
    pq.write_table(table, path, write_statistics=False)


def write_tables(output_dir: Path, tables: Mapping[Feed, Sequence[tuple]]) -> str:
    for feed, rows in tables.items():
        write_rows(output_dir / f"{feed.name}.parquet", feed, rows)
    return str(output_dir)


def generate_edge_case_rows(seed: int = 1) -> dict[Feed, list[tuple]]:
    rng = random.Random(seed)

    def biased_choice(default, *alternatives, p_default=0.85):
        return default if rng.random() < p_default else rng.choice(alternatives)

    def make_rows(num_rows: int, make_values) -> list[tuple]:
        """Return shuffled `(id, delivery, *values)` rows, some of which duplicate an earlier row's values."""
        rows = []
        for i in range(num_rows):
            values = (
                rng.choice(rows)[2:] if rows and rng.random() < 0.08 else make_values(i)
            )
            rows.append(
                (2**33 + 3 * i, DELIVERIES[i * len(DELIVERIES) // num_rows], *values)
            )
        return rng.sample(rows, num_rows)

    def random_car_id():
        return biased_choice(7, 0, -3, 2**62, None, p_default=0.55)

    def random_lateness_ms() -> int:
        return biased_choice(
            0, 1, 10, 2000, 10_000, 60_000, 600_000, 4_000_000, p_default=0.7
        )

    def make_timestamp(offset_ms: int):
        timestamp = START_TIME + timedelta(
            milliseconds=offset_ms - random_lateness_ms(),
            microseconds=biased_choice(0, 1, 999),
        )
        return biased_choice(
            timestamp,
            None,
            EPOCH,
            EPOCH - timedelta(minutes=90, microseconds=1),
            p_default=0.93,
        )

    def elapsed_ms(i: int) -> int:
        """Return the time offset of event `i`, at one event per second with periodic one- and five-minute gaps."""
        return 1000 * i + 59_000 * (i // 50) + 240_000 * (i // 150)

    def random_point():
        grid_point = (
            -74.0 + 0.0014 * rng.randint(-4, 4),
            40.75 + 0.00125 * rng.randint(-4, 4),
        )
        return biased_choice(grid_point, *INVALID_POINTS, *BOUNDARY_POINTS)

    def make_reading(i: int):
        odometer = 12.5 * (i - 120 * (i > 300))
        return (
            random_car_id(),
            biased_choice(rng.randrange(0, 101, 20), None, -1, 255, 85),
            biased_choice(odometer, None, nan, inf, 0.0),
            biased_choice(
                START_TIME_MS + elapsed_ms(i) - random_lateness_ms(),
                None,
                0,
                -1,
                -60_001,
                p_default=0.92,
            ),
        )

    def make_watermark(i: int):
        watermark_ms = biased_choice(
            START_TIME_MS + elapsed_ms(5 * i) - random_lateness_ms(),
            None,
            0,
            START_TIME_MS + 400_000,
        )
        return 2**33 + 30 * (i // 2), random_car_id(), watermark_ms

    def make_trip(i: int):
        origin = random_point()
        start_ms = elapsed_ms(4 * i)
        end_ms = start_ms + biased_choice(
            rng.randint(1, 40) * 1000, 0, -5000, 900_000, 10**11
        )
        return (
            random_car_id(),
            make_timestamp(start_ms),
            make_timestamp(end_ms),
            *origin,
            *biased_choice(random_point(), origin),
        )

    def make_order_factory(lag_minutes: int):
        return lambda i: (
            make_timestamp(60_000 * (2 * i - lag_minutes)),
            biased_choice("a", *NAMES, p_default=0.5),
            biased_choice(
                rng.choice([70, 100, 200]),
                None,
                0,
                -40,
                2**31 - 1,
                -(2**31),
                p_default=0.9,
            ),
            biased_choice("a", *NAMES, p_default=0.5),
        )

    def random_text():
        return biased_choice(
            " ".join(
                biased_choice("the", *WORDS, p_default=0.5)
                for _ in range(rng.randint(1, 9))
            ),
            None,
            "",
            "?!",
        )

    trips = make_rows(150, make_trip)
    messages = make_rows(60, lambda i: (rng.choice(NAMES),))
    return {
        feeds.CAR_READINGS: make_rows(600, make_reading),
        feeds.CAR_MARKS: make_rows(110, make_watermark),
        feeds.CAR_POSITIONS: make_rows(
            400,
            lambda i: (
                random_car_id(),
                make_timestamp(elapsed_ms(2 * i)),
                *random_point(),
            ),
        ),
        feeds.TRIPS: trips + rng.choices(trips, k=20),
        feeds.GEO_AREAS: AREAS,
        feeds.TELEMETRY_LINES: make_rows(
            51, lambda i: (TELEMETRY_LINES[i % len(TELEMETRY_LINES)],)
        ),
        feeds.REGULAR_ORDERS: make_rows(300, make_order_factory(lag_minutes=0)),
        feeds.VIP_ORDERS: make_rows(270, make_order_factory(lag_minutes=100)),
        feeds.TEXT_LINES: make_rows(
            80, lambda i: (make_timestamp(120_000 * i), random_text())
        ),
        feeds.WORD_LINES: list(
            enumerate(
                CSV_LINES * 2 + ["a"] * 20 + ["é" * 9000, '"' + 'a""' * 9000 + '"']
            )
        ),
        feeds.DOCUMENTS: [(i, random_text()) for i in range(40)],
        feeds.OUTBOX: messages + rng.choices(messages, k=10),
    }
