"""Test hot-key slicing, running aggregates and window frames against plain Python reference implementations."""

import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, spark_partition_id

from milepost.functions.measures import count, max_measure, min_measure, top_row, total
from milepost.operators.frames import (
    with_trailing_row_window,
    with_trailing_time_window,
)
from milepost.operators.running import aggregate_as_of, number_in_time_order, running
from milepost.operators.slices import SLICE, plan_slices
from tests.comparison import get_physical_plan

SCHEMA = "key string, seq long, time long, value int"


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    rng = random.Random(3)
    keys = ["hot"] * 4 + [None] * 4 + ["a", "b"]
    values = [None, -5, 0, 1, 7, 2**31 - 1]
    return [
        (rng.choice(keys), seq, rng.randint(-30, 30), rng.choice(values))
        for seq in range(-50, 250)
    ]


def aggregate_non_null(aggregate, values):
    non_null_values = [value for value in values if value is not None]
    return aggregate(non_null_values) if non_null_values else None


def test_hot_key_is_split_into_balanced_contiguous_slices(spark):
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "id AS seq"
    )
    labelled_df = plan_slices(df, ["key"], ["seq"]).label(df)
    slices = (
        labelled_df.groupBy("key", SLICE)
        .agg(F.count("*"), F.min("seq"), F.max("seq"))
        .orderBy(SLICE)
        .collect()
    )

    assert {row[SLICE] for row in slices if row.key != -1} == {0}
    hot_key_slices = [row[2:] for row in slices if row.key == -1]
    assert max(size for size, _, _ in hot_key_slices) < 30_000
    assert all(
        previous[2] < current[1] for previous, current in pairwise(hot_key_slices)
    )


def test_slices_are_evenly_partitioned_in_single_shuffle(spark):
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "id AS seq"
    )
    numbered_df = running(df, ["key"], ["seq"], through={"number": count()})
    numbered_df.collect()
    plan = get_physical_plan(numbered_df)
    final_exchange_ids = re.findall(
        r" Exchange \((\d+)\)", plan.partition("== Initial Plan ==")[0]
    )
    assert (
        len(
            set(final_exchange_ids)
            & set(re.findall(r"\((\d+)\) Exchange\nInput.*seq", plan))
        )
        == 1
    )
    partition_sizes = (
        numbered_df.groupBy(spark_partition_id()).agg(F.count("number")).collect()
    )
    assert max(size for _, size in partition_sizes) < 1.3 * 300_000 / len(
        partition_sizes
    )


def test_uniformly_distributed_keys_are_not_sliced(spark):
    df = spark.range(300_000).selectExpr("id % 1000 AS key", "id AS seq")
    assert not plan_slices(df, ["key"], ["seq"])


@pytest.mark.usefixtures("whole_or_cut")
def test_running_aggregates_through_before_and_after_current_row(spark, events):
    result = running(
        spark.createDataFrame(events, SCHEMA),
        ["key"],
        ["seq"],
        through={"so_far": total("value")},
        before={"earlier": count()},
        after={"later_low": min_measure("value")},
    )
    assert result.columns == [
        "key",
        "seq",
        "time",
        "value",
        "so_far",
        "earlier",
        "later_low",
    ]
    expected = [
        (
            *row,
            aggregate_non_null(
                sum,
                [
                    value
                    for key, seq, _, value in events
                    if key == row[0] and seq <= row[1]
                ],
            ),
            aggregate_non_null(
                sum, [1 for key, seq, _, _ in events if key == row[0] and seq < row[1]]
            ),
            aggregate_non_null(
                min,
                [
                    value
                    for key, seq, _, value in events
                    if key == row[0] and seq > row[1]
                ],
            ),
        )
        for row in events
    ]
    assert Counter(result.collect()) == Counter(expected)


@pytest.mark.parametrize(
    "last_wins, winners", [(False, [None, 2, 2, 2, 5]), (True, [None, 2, 3, 3, 5])]
)
def test_top_row_tie_breaking(spark, last_wins, winners):
    orders_df = spark.createDataFrame(
        enumerate([None, 100, 100, 40, 101], start=1), "seq long, price int"
    )
    result = running(
        orders_df,
        [],
        ["seq"],
        through={"top": top_row("price", "seq", last_wins=last_wins)},
    )
    assert [
        row[0] for row in result.orderBy("seq").select("top.seq").collect()
    ] == winners


@pytest.mark.usefixtures("whole_or_cut")
@pytest.mark.parametrize("inclusive", [True, False])
def test_as_of_aggregate(spark, events, inclusive):
    df = spark.createDataFrame(events, SCHEMA)
    result = aggregate_as_of(
        df,
        df,
        ["key"],
        row_position="time",
        event_position="time",
        measures={"seen": count()},
        inclusive=inclusive,
    )

    def count_as_of(key, cutoff):
        return sum(
            key is not None and key == other and time < cutoff + inclusive
            for other, _, time, _ in events
        )

    assert Counter(result.collect()) == Counter(
        (*row, count_as_of(row[0], row[2]) or None) for row in events
    )


def test_number_in_time_order_requires_time_as_first_sort_key(spark, events):
    with pytest.raises(ValueError, match="first sort key"):
        number_in_time_order(
            spark.createDataFrame(events, SCHEMA), "time", ["seq", "time"]
        )


@pytest.mark.usefixtures("whole_or_cut")
@pytest.mark.parametrize("reach", [0, 1, 45])
def test_trailing_row_window_spans_multiple_slices(spark, events, reach):
    def build_columns(window):
        return {"recent": collect_list("seq").over(window.rowsBetween(-reach, 0))}

    result = with_trailing_row_window(
        spark.createDataFrame(events, SCHEMA), ["key"], ["seq"], reach, build_columns
    ).collect()
    assert len(result) == len(events)
    for row in result:
        assert (
            row.recent
            == [seq for key, seq, _, _ in events if key == row.key and seq <= row.seq][
                -reach - 1 :
            ]
        )


@pytest.mark.usefixtures("whole_or_cut")
@pytest.mark.parametrize("span, include_start", [(1, False), (7, True), (100, False)])
def test_trailing_time_window(spark, events, span, include_start):
    measures = {"rows": count(), "high": max_measure("value")}
    df = spark.createDataFrame(events, SCHEMA)
    result = with_trailing_time_window(
        df, ["key"], "time", span, measures, include_start=include_start
    ).collect()
    assert len(result) == len(events)
    for row in result:
        frame = [
            v
            for key, _, time, v in events
            if key == row.key and 0 <= row.time - time < span + include_start
        ]
        assert (row.rows, row.high) == (len(frame), aggregate_non_null(max, frame))


def test_trailing_time_window_when_most_rows_share_one_timestamp(spark):
    df = spark.range(60_000).selectExpr(
        "1 AS key", "id AS seq", "if(id < 50000, 0, id) AS time"
    )
    result = with_trailing_time_window(df, ["key"], "time", 10, {"rows": count()})
    assert result.filter("time = 0").groupBy("rows").count().collect() == [
        (50_000, 50_000)
    ]
