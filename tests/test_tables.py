"""Tests for output tables and shared storage."""

import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, isnull, lit
from milepost.plans.trips.archive import archive_trips
from milepost.sinks.tables import AppendTable, KeyedTable, ValueLog, read_output
from milepost.sources.feeds import CAR_READINGS, TRIPS
from milepost.sources.jdbc import Database
from milepost.storage import SharedPath, create_scratch_folder, shared_folder
from tests.comparison import assert_same_rows


@pytest.fixture
def folder(spark, tmp_path) -> SharedPath:
    return SharedPath(spark, str(tmp_path / "table"))


@pytest.fixture
def rows_of(spark):
    return lambda *rows: spark.createDataFrame(rows, "key string, value int")


def test_append_is_idempotent_per_batch(spark, folder, rows_of):
    table = AppendTable(folder)
    for batch_id in (0, 1, 1):
        table.append(rows_of(("a", batch_id)), batch_id)
    assert sorted(read_output(spark, folder.uri).collect()) == [("a", 0), ("a", 1)]
    assert sorted(spark.read.parquet(folder.uri).collect()) == [
        ("a", 0, 0),
        ("a", 1, 1),
    ]


def test_failed_write_leaves_no_partial_data(folder, rows_of):
    table = AppendTable(folder)
    with pytest.raises(PySparkException):
        table.append(
            rows_of(("a", 1), ("b", 0)).withColumn("value", expr("int(1 div value)")), 0
        )
    assert table.read().collect() == []
    assert folder.names() == ["_table.json"]


def test_append_rejects_schema_mismatch(folder, rows_of):
    AppendTable(folder).append(rows_of(("a", 1)), 0)
    with pytest.raises(ValueError, match="value:int"):
        AppendTable(folder).append(rows_of(("a", 1)).withColumn("value", lit("one")), 1)


def test_append_routed_rejects_rows_without_target_table(folder, rows_of):
    with pytest.raises(ValueError, match="key=b"):
        AppendTable.append_routed(
            rows_of(("a", 1), ("b", 2)), "key", {"a": AppendTable(folder)}, 0
        )


def test_upsert_keeps_latest_values_across_compactions_and_retries(
    spark, folder, rows_of
):
    table = KeyedTable(folder, ["key"], max_parts=2)
    expected = {}
    for batch_id, key in enumerate(["a", None, "b", "a", None, "c", "b"]):
        expected_before = dict(expected)
        expected[key] = batch_id
        for _ in range(2):
            table.upsert(rows_of((key, batch_id)), batch_id)
        assert dict(table.read(before=batch_id).collect()) == expected_before
    assert read_output(spark, folder.uri).count() == len(expected)
    assert dict(table.read().collect()) == expected
    assert dict(table.look_up(rows_of((None, 0), ("c", 0), ("x", 0))).collect()) == {
        None: 4,
        "c": 5,
    }
    assert sorted(folder.names()) == [
        "_table.json",
        "micro_batch=5",
        "snapshot=4",
        "snapshot=6",
    ]


def test_snapshots_from_previous_run_are_retained(spark, folder, tmp_path):
    ValueLog(folder).write("old", 0)
    resumed_log = ValueLog(
        SharedPath(spark, str(shutil.copytree(folder.uri, tmp_path / "inherited")))
    )
    for batch_id in (1, 2, 3):
        resumed_log.write(batch_id, batch_id)
    assert sorted(resumed_log.folder.names()) == [
        "snapshot=0",
        "snapshot=2",
        "snapshot=3",
    ]
    assert resumed_log.read(before=3) == 2


def test_scratch_folders_are_unique_and_on_shared_storage(spark):
    first_dir = create_scratch_folder(spark)
    second_dir = create_scratch_folder(spark)
    assert first_dir != second_dir and first_dir.names() == []
    assert first_dir.uri.startswith(shared_folder(spark).uri)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
@pytest.mark.parametrize("look_up", [shared_folder, Database.of_session])
def test_cluster_does_not_fall_back_to_local_storage(master, look_up):
    unconfigured_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    unconfigured_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="all executors"):
        look_up(unconfigured_spark)


def test_trip_archive_is_partitioned_by_day_and_overwritten_on_rerun(
    spark, odd_tables, folder
):
    trips_df = TRIPS.read(spark, odd_tables)
    expected = archive_trips(trips_df, folder.uri).toArrow()
    assert "start_day=2025-03-09" in {path.name for path in Path(folder.uri).iterdir()}
    assert_same_rows(archive_trips(trips_df, folder.uri), expected)
    assert_same_rows(
        spark.read.parquet(folder.uri).select(*expected.column_names), expected
    )

    archive_trips(trips_df.filter(isnull("start_ts")), folder.uri)
    assert read_output(spark, folder.uri).select("start_day").distinct().collect() == [
        (None,)
    ]


def test_trip_archive_refuses_to_overwrite_unrelated_files(spark, odd_tables, folder):
    (folder / "notes.txt").write_text("mine")
    with pytest.raises(ValueError, match="aren't a table"):
        archive_trips(TRIPS.read(spark, odd_tables), folder.uri)
    assert folder.names() == ["notes.txt"]
