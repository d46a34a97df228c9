"""Tests for fold and trigger semantics, slice summaries and execution on Spark."""

import random
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from milepost.operators.fold_rows import as_array
from milepost.operators.folds import (
    STATE,
    WARM_UP_ROWS,
    AssociativeReduce,
    FoldResult,
    Reduce,
    fold_by_key,
)
from milepost.operators.slices import SLICE
from milepost.operators.triggers import (
    DeltaTrigger,
    IncreaseTrigger,
    RecentMaxOnTrigger,
)
from milepost.session import default_settings

COLUMNS = ("seq", "speed", "distance", "ts_ms")
SCHEMA = "car long, seq long, speed int, distance double, ts_ms long"
FIELDS = np.dtype(
    {"names": [*COLUMNS, "_earlier_high"], "formats": ["i8", "i4", "f8", "i8", "f8"]}
)

drive_strategy = st.lists(
    st.tuples(st.integers(0, 3), st.integers(-30, 40), st.integers(-6, 8)),
    min_size=1,
    max_size=80,
).map(
    lambda steps: as_rows(
        zip(
            range(len(steps)),
            (speed for speed, _, _ in steps),
            accumulate(float(metres) for _, metres, _ in steps),
            accumulate(millis for _, _, millis in steps),
        )
    )
)


def as_rows(values) -> list[dict]:
    return [dict(zip(COLUMNS, row)) for row in values]


def top_speed_fold(horizon: int) -> RecentMaxOnTrigger:
    return RecentMaxOnTrigger(
        IncreaseTrigger(["seq", "distance"], "distance", 50),
        by="speed",
        time="ts_ms",
        horizon=horizon,
    )


def run_fold_reports(
    fold: RecentMaxOnTrigger, rows: list[dict]
) -> tuple[dict, dict[int, int]]:
    """Return the final state and a mapping from each triggering row's `seq` to the top-speed row's `seq`."""
    state, (fired_indices, columns) = fold.advance(None, as_array(rows, FIELDS))
    return state, {
        rows[index]["seq"]: top_seq
        for index, top_seq in zip(fired_indices, columns["top"]["seq"].tolist())
    }


def expected_reports(rows: list[dict], horizon: int) -> dict[int, int]:
    anchor, reports = rows[0], {}
    for index, row in enumerate(rows):
        if row["distance"] - anchor["distance"] > 50:
            anchor, seen_rows = row, rows[: index + 1]
            max_ts = max(reading["ts_ms"] for reading in seen_rows)
            window_rows = [
                reading for reading in seen_rows if reading["ts_ms"] > max_ts - horizon
            ]
            reports[row["seq"]] = max(
                window_rows, key=lambda reading: reading["speed"]
            )["seq"]
    return reports


def count_hot_key_slices(result: FoldResult) -> int:
    return result.rows.filter("car = 0").select(SLICE).distinct().count()


@pytest.mark.parametrize(
    "horizon, winners", [(10_000, {4: 2, 6: 4}), (10, {4: 4, 6: 6})]
)
def test_top_speed_boundary_conditions(horizon, winners):
    rows = as_rows(
        [
            (1, 50, 0, 0),
            (2, 90, 25, 1000),
            (
                3,
                90,
                50,
                2000,
            ),  # A delta equal to the threshold does not fire the trigger
            (4, 60, 66, 3000),
            (5, 40, 100, 11_000),
            (6, 55, 117, 12_000),  # Row 3 is exactly one horizon old, so it is excluded
            (7, 100, 145, 13_000),
        ]
    )
    assert run_fold_reports(top_speed_fold(horizon), rows)[1] == winners


@settings(max_examples=300, deadline=None, database=None)
@given(drive_strategy, st.integers(1, 20))
def test_top_speed_matches_reference_with_bounded_state(rows, horizon):
    delta_trigger = DeltaTrigger(
        ["seq", "distance"],
        lambda anchor, row: row["distance"] - anchor["distance"],
        50,
    )
    for fold in (
        top_speed_fold(horizon),
        RecentMaxOnTrigger(delta_trigger, by="speed", time="ts_ms", horizon=horizon),
    ):
        state, reports = run_fold_reports(fold, rows)
        assert reports == expected_reports(rows, horizon)
        assert len(state["contenders"]) <= horizon


def test_threshold_check_uses_floating_point_difference_not_sum():
    for tenths in range(-600, 600, 7):
        boundary = tenths / 10 + 50
        distances = [
            tenths / 10,
            *(boundary + ulps * np.spacing(boundary + 1e-9) for ulps in range(-3, 4)),
            boundary + 1,
        ]
        rows = as_rows(
            (seq, 0, distance, seq) for seq, distance in enumerate(distances)
        )
        assert run_fold_reports(top_speed_fold(1), rows)[1] == expected_reports(rows, 1)


@settings(max_examples=300, deadline=None, database=None)
@given(drive_strategy, st.sets(st.integers(1, 79), max_size=4))
def test_top_speed_slice_summaries_reproduce_exact_state(rows, split_points):
    fold, state = top_speed_fold(10), None
    for start, stop in pairwise(
        [0, *sorted(split for split in split_points if split < len(rows)), len(rows)]
    ):
        slice_rows = as_array(rows[start:stop], FIELDS)
        slice_rows["_earlier_high"] = max(
            (row["distance"] for row in rows[:start]), default=-np.inf
        )
        summary = None
        for row in slice_rows.reshape(-1, 1):
            summary = fold.summarize(summary, row, guess=None)
        state, expected = (
            fold.skip(state, fold.finish(summary)),
            fold.advance(state, slice_rows)[0],
        )
        assert state == expected


def test_rejects_invalid_parameters():
    with pytest.raises(ValueError, match="threshold"):
        IncreaseTrigger(["distance"], "distance", -1)
    with pytest.raises(ValueError, match="horizon"):
        top_speed_fold(0)


@pytest.mark.usefixtures("whole_or_cut")
def test_fold_preserves_state_across_arrow_batches_and_runs(spark):
    rng = random.Random(2)
    readings = [
        (
            rng.choice([0, 0, 0, 2**62 + 1, None]),
            seq,
            rng.randrange(4),
            seq * 9.0,
            seq * 4 - rng.randrange(9),
        )
        for seq in range(400)
    ]
    df = spark.createDataFrame(readings, SCHEMA)
    fold = top_speed_fold(30)
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        first_run = fold_by_key(df.filter("seq < 150"), ["car"], ["seq"], fold)
        second_run = fold_by_key(
            df.filter("seq >= 150"), ["car"], ["seq"], fold, first_run.states()
        )
        reports = (
            first_run.emitted()
            .union(second_run.emitted())
            .select("seq", "top.seq")
            .collect()
        )

    expected = {}
    for car in {row[0] for row in readings}:
        expected |= expected_reports(
            as_rows(row[1:] for row in readings if row[0] == car), 30
        )
    assert sorted(reports) == sorted(expected.items())


@pytest.fixture
def long_drive(spark):
    """Return readings for one car with a constant distance increment and slices much longer than the warm-up."""
    return spark.range(40 * WARM_UP_ROWS).selectExpr(
        "0 AS car",
        "id AS seq",
        "double(pmod(hash(id), 100)) AS speed",
        "id * 7D AS distance",
    )


def test_convergent_fold_runs_in_parallel_and_is_bit_exact(long_drive):
    ema = Reduce(
        ["speed"], lambda acc, row: {"speed": 0.9 * acc["speed"] + 0.1 * row["speed"]}
    )
    result = fold_by_key(long_drive, ["car"], ["seq"], ema)
    sequential_state, _ = ema.advance(
        None, long_drive.select("speed").toArrow().to_pylist()
    )
    assert result.states().first()[STATE].asDict(recursive=True) == sequential_state
    assert count_hot_key_slices(result) > 10


def test_non_convergent_fold_matches_sequential_result(long_drive):
    digest = Reduce(
        ["seq"],
        lambda acc, row: {"seq": (31 * acc["seq"] + row["seq"]) % 1_000_003},
        emit_each=True,
    )
    emitted_df = (
        fold_by_key(long_drive, ["car"], ["seq"], digest)
        .emitted()
        .orderBy("seq")
        .select("reduced.seq")
    )
    expected = accumulate(
        range(40 * WARM_UP_ROWS), lambda acc, seq: (31 * acc + seq) % 1_000_003
    )
    assert emitted_df.toArrow()[0].to_pylist() == list(expected)


def test_increase_trigger_runs_in_parallel_and_matches_delta_trigger(long_drive):
    increase_result = fold_by_key(
        long_drive, ["car"], ["seq"], IncreaseTrigger(["distance"], "distance", 50)
    )
    delta_trigger = DeltaTrigger(
        ["distance"], lambda anchor, row: row["distance"] - anchor["distance"], 50
    )
    expected = [(8 * firing_no, firing_no) for firing_no in range(1, 5 * WARM_UP_ROWS)]
    for result in (
        increase_result,
        fold_by_key(long_drive, ["car"], ["seq"], delta_trigger),
    ):
        assert sorted(result.emitted().select("seq", "firing_no").collect()) == expected
    assert count_hot_key_slices(increase_result) > 10


def test_delta_trigger_runs_in_parallel_when_distance_is_constant_for_whole_slices(
    long_drive,
):
    mostly_idle_df = long_drive.withColumn("distance", expr("seq div 9000 * 99D"))
    trigger = DeltaTrigger(
        ["seq", "distance"],
        lambda anchor, row: abs(row["distance"] - anchor["distance"]),
        50,
    )
    result = fold_by_key(mostly_idle_df, ["car"], ["seq"], trigger)
    expected = [
        (9000 * firing_no, 9000 * (firing_no - 1), firing_no)
        for firing_no in range(1, 9)
    ]
    assert (
        sorted(result.emitted().select("seq", "anchor.seq", "firing_no").collect())
        == expected
    )
    assert count_hot_key_slices(result) > 12


def test_non_convergent_associative_reduce_runs_in_parallel(long_drive):
    def merge_last_and_sum(left: dict, right: dict) -> dict:
        return {"seq": right["seq"], "speed": left["speed"] + right["speed"]}

    result = fold_by_key(
        long_drive,
        ["car"],
        ["seq"],
        AssociativeReduce(["seq", "speed"], merge_last_and_sum),
    )
    assert result.states().first()[STATE] == (
        long_drive.agg(F.max("seq"), F.sum("speed")).first(),
        40 * WARM_UP_ROWS,
    )
    assert count_hot_key_slices(result) > 10


def test_fold_is_sliced_with_100_000_values_per_threshold(spark):
    df = spark.range(900_000).selectExpr(
        "0 car", "id seq", "7 speed", "id / 2048 AS distance", "id AS ts_ms"
    )
    result = fold_by_key(df, ["car"], ["seq"], top_speed_fold(30))
    output_rows = result.rows.select("seq", "_output.top.seq").collect()
    assert sorted(row for row in output_rows if row[1]) == [
        (102_401 * n, 102_401 * n - 29) for n in range(1, 9)
    ]
    slice_ends = sorted(seq for seq, top_seq in output_rows if top_seq is None)
    assert np.diff([0, *slice_ends]).max() < 900_000 / 8
