"""Tests for CSV files, the catalog, JDBC databases, message topics and SQL table functions."""

import re
from collections import Counter
from itertools import product

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from milepost.functions.registry import register_python_table_function
from milepost.plans.messages.relay import ALERT_SCHEMA, start_speeding_relay
from milepost.plans.words.counts import table_function
from milepost.sources.catalog import (
    InsertSet,
    create_table,
    scratch_database,
    temporary_tables,
)
from milepost.sources.csv import (
    NULL_MARKER,
    create_csv_table,
    insert_csv,
    read_csv_table,
    scan_csv,
)
from milepost.sources.feeds import TEXT_LINES
from milepost.sources.jdbc import Database
from milepost.sources.topics import Topic
from milepost.streaming.job import StreamJob
from tests.comparison import assert_same_rows


def test_scan_csv_classifies_valid_empty_and_malformed_lines(spark, tmp_path):
    # The malformed lines are synthetic test data.
    expected_by_line = {
        "a,1": ("a", 1, "ok"),
        '" a,""b"" ","2"': (' a,"b" ', 2, "ok"),
        '"",': ("", None, "ok"),
        ",3": (None, 3, "ok"),
        "": (None, None, "empty"),
        "a": (None, None, "malformed"),
        "a,1,2": (None, None, "malformed"),
        "a,one": (None, None, "malformed"),
        'a"b,1': (None, None, "malformed"),
        '"a,1': (None, None, "malformed"),
    }
    (tmp_path / "lines.csv").write_text("\r\n".join(expected_by_line))
    result = scan_csv(spark, str(tmp_path), "name string, amount int").collect()
    assert {
        row.raw_line: (row.name, row.amount, row.status) for row in result
    } == expected_by_line


def test_csv_table_round_trips_arbitrary_text(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product('",\\\r\n a\0#', repeat=length)
    ]
    texts = [
        "\ufeffa",
        *texts,
        None,
        "null",
        "NULL",
        "\\N",
        NULL_MARKER,
        NULL_MARKER[0],
        NULL_MARKER[0] + NULL_MARKER,
    ]
    rows = [(text, number or None, text) for number, text in enumerate(texts)]
    with scratch_database(spark):
        create_csv_table(
            spark, "texts", "a string, number int, b string", str(tmp_path)
        )
        insert_csv(spark.createDataFrame(rows, "x string, y int, z string"), "texts")
        assert Counter(read_csv_table(spark, "texts").collect()) == Counter(rows)


def test_temporary_table_is_session_scoped(spark, tmp_path):
    other_session = spark.newSession()
    with scratch_database(spark) as database:
        spark.range(3).write.saveAsTable(f"{database}.numbers", path=str(tmp_path))
        other_session.sql(f"USE {database}")
        with temporary_tables(numbers=spark.range(5)):
            assert spark.table("numbers").count() == 5
            assert spark.table(f"{database}.numbers").count() == 3
            assert other_session.table("numbers").count() == 3
        assert spark.table("numbers").count() == 3
    assert spark.catalog.currentDatabase() == "default"
    assert not spark.catalog.databaseExists(database)
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_existing_temporary_table_is_not_replaced(spark):
    with temporary_tables(taken=spark.range(1)):
        with pytest.raises(AnalysisException), temporary_tables(taken=spark.range(2)):
            pass
        assert spark.table("taken").count() == 1


def test_insert_set_defers_execution_and_reads_input_once(spark, tmp_path):
    with scratch_database(spark):
        for name in ("first", "second"):
            create_table(spark, name, "id bigint", str(tmp_path / name))
        spark.range(2).write.insertInto("first")
        inserts = InsertSet(spark, source=spark.table("first"))
        inserts.add("INSERT INTO first SELECT id + :step FROM source", step=10)
        inserts.add("INSERT INTO second SELECT id FROM source")
        assert spark.table("second").isEmpty()

        inserts.run()
        assert sorted(row.id for row in spark.table("first").collect()) == [
            0,
            1,
            10,
            11,
        ]
        assert sorted(row.id for row in spark.table("second").collect()) == [0, 1]


def test_jdbc_round_trips_large_integers_and_nulls(spark):
    rows = [(-(2**62), None), (None, 2**63 - 1), (2**62 + 1, -1)]
    database = Database.of_session(spark)
    database.create("amounts", spark.createDataFrame(rows, "id bigint, amount bigint"))
    assert Counter(database.read(spark, "amounts", split_by="id").collect()) == Counter(
        rows
    )


def test_jdbc_write_leaves_no_duplicates_after_task_retry(spark, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def duplicate_initial_write(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        if mode == "errorifexists":
            original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_initial_write)
    database = Database.of_session(spark)
    database.create("numbers", spark.range(5))
    assert database.read(spark, "numbers", split_by="id").count() == 5
    with pytest.raises(AnalysisException, match="already exists"):
        database.create("numbers", spark.range(1))


def test_relay_resumes_from_offsets_and_counts_malformed_messages(spark, tmp_path):
    readings = Topic.in_folder(str(tmp_path / "readings"))
    alerts = Topic.in_folder(str(tmp_path / "alerts"))
    job = StreamJob.scratch(spark)

    def run_relay(*payloads: str):
        df = spark.createDataFrame(
            [(None, payload.encode()) for payload in payloads],
            "key binary, value binary",
        )
        df.write.mode("append").parquet(str(tmp_path / "readings"))
        query = start_speeding_relay(job, readings, alerts)
        query.awaitTermination()
        return query.lastProgress.observedMetrics["messages"]

    # Both the valid and malformed messages are synthetic test data.
    assert run_relay(
        '{"seq": 1, "car_id": 7, "speed": 95}', '{"seq": 2, "speed": 80}'
    ) == (2, 0)
    assert run_relay(
        '{"seq": 3, "speed": 85}',
        '{"seq": 4, "speed": 99, "ts_ms": "noon"}',
        "{cut off",
    ) == (3, 2)
    assert sorted(
        alerts.read(spark, ALERT_SCHEMA).select("seq", "excess_kmh").collect()
    ) == [(1, 15), (3, 5)]


def test_python_udtf_matches_sql_table_function(spark, odd_tables):
    def count_words(line: str | None):
        words = re.findall("[a-z0-9_]+", (line or "").lower())
        return [
            (word, words.index(word), count) for word, count in Counter(words).items()
        ]

    register_python_table_function(
        spark,
        "python_words",
        "word string, first_pos int, occurrences int",
        count_words,
    )
    lines_df = TEXT_LINES.read(spark, odd_tables)
    result = spark.sql(
        "SELECT seq, words.* FROM {lines}, LATERAL python_words(line) AS words",
        lines=lines_df,
    )
    assert_same_rows(result, table_function(spark, odd_tables).toArrow())
