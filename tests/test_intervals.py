"""Test interval, watermark and window operators against plain Python reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from milepost.functions.measures import count, max_measure, total
from milepost.operators.intervals import aggregate_intervals, join_within
from milepost.operators.marks import flush_by_marks
from milepost.operators.windows import group_by_window, sessionize

KEYS = [1, 1, 1, 2, None]


@pytest.fixture(scope="module")
def intervals() -> list[tuple]:
    rng = random.Random(5)
    starts = [rng.randint(-60, 60) for _ in range(120)]
    rows = [
        (n, rng.choice(KEYS), start, start + rng.choice([-1, 0, 3, 90]))
        for n, start in enumerate(starts)
    ]
    return [*rows, (-1, 1, None, 5), (-2, 1, 5, None)]


@pytest.fixture(scope="module")
def points() -> list[tuple]:
    rng = random.Random(6)
    return [
        *((n, rng.choice(KEYS), rng.randint(-80, 80)) for n in range(200)),
        (-1, 1, None),
    ]


@pytest.fixture(scope="module")
def pairs(intervals, points) -> list[tuple]:
    return [
        (interval_id, point_id)
        for interval_id, key, start, end in intervals
        for point_id, point_key, position in points
        if None not in (key, start, end, position)
        and key == point_key
        and start <= position <= end
    ]


@pytest.fixture
def frames(spark, intervals, points) -> tuple:
    return (
        spark.createDataFrame(intervals, "id long, key int, start long, end long"),
        spark.createDataFrame(points, "point long, key int, at long"),
    )


@pytest.mark.usefixtures("whole_or_cut")
def test_join_within_finds_all_matches_for_any_interval_length(frames, pairs):
    joined_df = join_within(
        *frames, ["key"], start="start", end="end", position="at", usual_length=3
    )
    assert Counter(joined_df.select("id", "point").collect()) == Counter(pairs)


@pytest.mark.usefixtures("whole_or_cut")
def test_aggregate_intervals(frames, pairs):
    measures = {"points": count(), "sum": total("point"), "last": max_measure("point")}
    result = aggregate_intervals(
        *frames,
        ["key"],
        interval_id="id",
        start="start",
        end="end",
        position="at",
        measures=measures,
    )
    points_by_interval = defaultdict(list)
    for interval_id, point_id in pairs:
        points_by_interval[interval_id].append(point_id)
    expected = [
        (interval_id, len(ids), sum(ids), max(ids))
        for interval_id, ids in points_by_interval.items()
    ]
    assert sorted(result.drop("key").collect()) == sorted(expected)


def test_aggregate_intervals_avoids_join_explosion_on_heavy_overlap(spark):
    # Joining each interval to its points would produce two billion rows.
    intervals_df = spark.range(20_000).selectExpr(
        "id", "1 AS key", "id AS start", "id + 99999 AS end"
    )
    points_df = spark.range(120_000).selectExpr("1 AS key", "id AS at")
    result = aggregate_intervals(
        intervals_df,
        points_df,
        ["key"],
        interval_id="id",
        start="start",
        end="end",
        position="at",
        measures={"points": count()},
    )
    assert result.groupBy("points").count().collect() == [(100_000, 20_000)]


@pytest.mark.usefixtures("whole_or_cut")
def test_flush_by_marks_handles_non_monotonic_watermarks(spark):
    rng = random.Random(7)
    records = [
        (rng.choice([1, 1, 2]), position, rng.randint(0, 100), None, 1)
        for position in range(300)
    ]
    marks = [
        (rng.choice([1, 1, 2, 3]), rng.randrange(280), rng.randint(0, 95), n, None)
        for n in range(90)
    ]

    pending, expected = [], {}
    for key, position, time, mark_id, _ in sorted(
        records + marks, key=lambda row: (row[1], row[4] is None, row[3])
    ):
        if mark_id is None:
            pending.append((key, position, time))
        elif flushed := [
            record for record in pending if record[0] == key and record[2] <= time
        ]:
            expected[mark_id] = len(flushed)
            pending = [record for record in pending if record not in flushed]

    df = spark.createDataFrame(
        records + marks, "key int, position long, time long, mark_id long, records long"
    )
    result = flush_by_marks(df, ["key"], {"records": count()})
    assert sorted(result.flushed.select("mark_id", "records").collect()) == sorted(
        expected.items()
    )
    assert sorted(result.pending.drop("records").collect()) == sorted(pending)
    assert result.last_position == 299


@pytest.mark.parametrize("lateness", [None, timedelta(seconds=1)])
def test_sliding_windows_match_for_epoch_millis_and_timestamps(spark, lateness):
    def to_datetime(millis: int) -> datetime:
        return datetime(1970, 1, 1) + timedelta(milliseconds=millis)

    df = spark.createDataFrame(
        [(ms, to_datetime(ms)) for ms in (-1, 0, 1999, 2000, 5000)],
        "ms long, ts timestamp_ntz",
    )
    window_options = {
        "size": timedelta(seconds=5),
        "slide": timedelta(seconds=2),
        "lateness": lateness,
    }
    expected = {-4000: 2, -2000: 4, 0: 3, 2000: 2, 4000: 1}
    assert (
        dict(
            group_by_window(
                df, [], "ms", {"rows": F.count("*")}, **window_options
            ).collect()
        )
        == expected
    )
    counts_by_timestamp = dict(
        group_by_window(
            df, [], "ts", {"rows": F.count("*")}, **window_options
        ).collect()
    )
    assert counts_by_timestamp == {
        to_datetime(start): row_count for start, row_count in expected.items()
    }


@pytest.mark.usefixtures("whole_or_cut")
def test_inactivity_equal_to_gap_does_not_end_session(spark):
    times = [*range(-100, 101, 10), 111, 111, 122, None]
    df = spark.createDataFrame([(1, time) for time in times], "key int, time long")
    sessions_df = sessionize(df, ["key"], "time", 10, {"rows": count()})
    assert sorted(sessions_df.collect()) == [
        (1, -100, 100, 21),
        (1, 111, 111, 2),
        (1, 122, 122, 1),
    ]
