"""Tests for physical plans: predicate pushdown, column pruning, shuffle counts and skew handling."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from milepost.functions.geo import Point
from milepost.functions.measures import count
from milepost.operators.areas import join_areas
from milepost.operators.intervals import aggregate_intervals
from milepost.operators.salting import salted_join
from milepost.plans import get_reports
from milepost.session import default_settings
from milepost.sources.feeds import CAR_READINGS
from tests.comparison import assert_same_rows, get_physical_plan
from tests.event_log import count_input_rows

REPORTS = get_reports()


@pytest.mark.parametrize(
    "name, pushed, read",
    [
        ("filter_records", "GreaterThan(speed,80)", "seq,car_id,speed,ts_ms"),
        (
            "trip_heading",
            "GreaterThanOrEqual(end_lat,40.5)",
            "trip_id,start_lon,start_lat,end_lon,end_lat",
        ),
        ("delta_trigger", "IsNotNull(car_id)", "seq,car_id,distance"),
        ("over_window", "IsNotNull(ts)", "seq,ts,product_name,price"),
    ],
)
def test_predicate_pushdown_and_column_pruning(spark, small_tables, name, pushed, read):
    plan = get_physical_plan(REPORTS[name](spark, small_tables))
    assert pushed in re.search("PushedFilters: .*", plan)[0]
    assert re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan)[1]) == read.split(
        ","
    )


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("table_function", 0),
        ("running_max_by_last", 1),
        ("mark_violations", 1),
        ("time_evictor", 1),
        ("top_speed", 1),
    ],
)
def test_number_of_shuffles(spark, small_tables, name, shuffles):
    assert (
        len(
            re.findall(
                r"\(\d+\) Exchange",
                get_physical_plan(REPORTS[name](spark, small_tables)),
            )
        )
        == shuffles
    )


@pytest.mark.usefixtures("hot_keys_cut")
@pytest.mark.parametrize("name", ["running_max_by_last"])
def test_splitting_hot_key_adds_only_one_scan(spark, odd_tables, tmp_path, name):
    rows_read = count_input_rows(
        lambda: REPORTS[name](spark, odd_tables).collect(), spark, tmp_path / "log"
    )
    assert rows_read / CAR_READINGS.read(spark, odd_tables).count() == pytest.approx(
        2, abs=0.01
    )


def test_salted_join_balances_partitions_with_hot_keys_on_either_side(spark):
    left_df = spark.range(60_000).selectExpr("id AS a", "if(id % 2 = 0, 1, id) AS key")
    right_df = spark.range(60_000).selectExpr("id AS b", "if(id % 2 = 0, 3, id) AS key")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with default_settings(spark, shuffle_join_conf):
        joined_df = salted_join(left_df, right_df, ["key"])
        assert_same_rows(joined_df, left_df.join(right_df, "key").toArrow())
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / len(partition_sizes)


@pytest.mark.usefixtures("hot_keys_cut")
def test_salted_join_emits_each_pair_once_when_key_is_hot_on_both_sides(spark):
    left_df = spark.range(90).selectExpr(
        "id AS a", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key"
    )
    right_df = left_df.withColumnRenamed("a", "b")
    assert_same_rows(
        salted_join(left_df, right_df, ["key"]), left_df.join(right_df, "key").toArrow()
    )


def test_aqe_splits_skewed_tile_in_area_join(spark):
    points_df = spark.range(60_000).selectExpr(
        "xxhash64(id) AS id", "if(id % 2 = 0, 0, id) / 1e3 AS lon", "0D AS lat"
    )
    areas_df = spark.range(0, 60_000, 10).selectExpr(
        "id / 1e3 AS west", "west + 1e-3 AS east", "0D south", "0D north"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with default_settings(spark, skew_join_conf):
        joined_df = join_areas(points_df, areas_df, Point())
        joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


def test_interval_join_inputs_come_directly_from_shuffles_to_allow_skew_splitting(
    spark,
):
    points_df = spark.range(100).selectExpr("id % 2 AS key", "id AS at")
    intervals_df = points_df.selectExpr(
        "at AS id", "key", "at AS start", "at + 9 AS end"
    )
    columns = {"interval_id": "id", "start": "start", "end": "end", "position": "at"}
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            aggregate_intervals(
                intervals_df,
                points_df,
                ["key"],
                **columns,
                measures={"points": count()},
            )
        )
    assert len(re.findall(r"Sort \(\d+\)\n.*Exchange", plan)) == 2
