import inspect
import os
import signal
import threading
import time
from pathlib import Path

import pytest

from milepost.cli import RESULT_READERS, build_parser, main
from milepost.plans.orders.running import product_store
from milepost.sinks.tables import read_output
from milepost.sources.catalog import scratch_database
from milepost.sources.feeds import CAR_READINGS, OUTBOX, REGULAR_ORDERS, VIP_ORDERS
from milepost.streaming.backlog import BacklogEntry, split_backlog
from milepost.streaming.job import StreamJob
from tests.comparison import assert_same_rows, load_expected_sql, run_sql
from tests.odd_tables import DELIVERIES, generate_edge_case_rows, write_rows


@pytest.fixture
def folders(tmp_path) -> list[str]:
    return [
        "--output",
        str(tmp_path / "output"),
        "--checkpoint",
        str(tmp_path / "checkpoint"),
    ]


@pytest.mark.parametrize("name", RESULT_READERS)
def test_job_signature_matches_inputs_and_help_is_available(name, capsys):
    start_job, *feeds = RESULT_READERS[name]
    parameters = inspect.signature(start_job).parameters.values()
    required = [
        param
        for param in parameters
        if param.kind is not param.KEYWORD_ONLY and param.default is param.empty
    ]
    assert len(required) == 1 + len(feeds)
    with pytest.raises(SystemExit):
        build_parser().parse_args(["stream", name, "--help"])
    assert "--checkpoint" in capsys.readouterr().out


def test_job_applies_options_and_resumes_from_checkpoint(spark, tmp_path, folders):
    command = [
        "stream",
        "top-speeds",
        "--car-readings",
        str(tmp_path / "in"),
        *folders,
        "--metres=5",
        "--horizon=0.5",
    ]
    write_rows(
        tmp_path / "in/1.parquet",
        CAR_READINGS,
        [(1, 0, 7, 90, 0.0, 0), (2, 0, 7, 60, 3.0, 400)],
    )
    main(command)
    write_rows(tmp_path / "in/2.parquet", CAR_READINGS, [(3, 0, 7, 10, 6.0, 800)])
    main(command)
    assert read_output(spark, str(tmp_path / "output/rows")).collect() == [
        (7, 3, 2, 60, 3.0, 400)
    ]
    (line,) = spark.read.text(str(tmp_path / "output/lines")).collect()
    assert line.value.startswith("current timestamp:") and line.value.endswith(
        ", (7,60,3.0,400)"
    )


@pytest.mark.parametrize(
    "job, report, feeds",
    [
        ("running-spend", "running_sum", [REGULAR_ORDERS]),
        ("closed-hours", "multi_input_window", [REGULAR_ORDERS, VIP_ORDERS]),
    ],
)
def test_max_batch_bytes_splits_only_at_delivery_boundaries(
    spark, odd_tables, tmp_path, folders, job, report, feeds
):
    for feed in feeds:
        # Write the deliveries in reverse order, interleaving each one's rows across three files.
        for delivery in reversed(DELIVERIES):
            rows = [
                row for row in generate_edge_case_rows()[feed] if row[1] == delivery
            ]
            for part, name in enumerate(
                [
                    f"{delivery}.parquet",
                    f"{delivery}/a.parquet",
                    f"[{delivery}], b.parquet",
                ]
            ):
                write_rows(tmp_path / feed.name / name, feed, rows[part::3])
    input_args = [
        f"--{feed.name.replace('_', '-')}={tmp_path / feed.name}" for feed in feeds
    ]
    for _ in range(2):
        main(["stream", job, *input_args, *folders, "--max-batch-bytes=1"])
    assert len(list((tmp_path / "output/rows").glob("micro_batch=*"))) == len(
        DELIVERIES
    )
    assert_same_rows(
        read_output(spark, str(tmp_path / "output/rows")),
        run_sql(load_expected_sql()[report], odd_tables),
    )


def test_deliveries_with_overlapping_arrival_ranges_stay_in_one_batch():
    ranges = [
        (0, 0, 9),
        (1, 20, 29),
        (2, 30, 39),
        (3, 15, 49),
        (4, 50, 59),
        (5, 60, 69),
    ]
    entries = [
        BacklogEntry(delivery, first, delivery, last, 10, str(delivery), "feed")
        for delivery, first, last in ranges
    ]
    assert [
        "".join(entry.name for entry in batch)
        for batch in split_backlog(entries, max_bytes=20)
    ] == ["0", "123", "45"]


def test_file_word_count_preserves_state_across_restarts(spark, tmp_path, folders):
    command = [
        "stream",
        "file-word-count",
        "--text-files",
        str(tmp_path / "in"),
        *folders,
        "--max-batch-bytes=1",
    ]
    (tmp_path / "in/4").mkdir(parents=True)
    for name, text in (("verse.txt", "To be\nor"), ("4/more.txt", "TO")):
        (tmp_path / "in" / name).write_text(text)
        main(command)
    counts_df = read_output(spark, str(tmp_path / "output/rows")).drop("text_line")
    assert sorted(counts_df.collect()) == [
        ("be", 1, 0),
        ("or", 1, 0),
        ("to", 1, 0),
        ("to", 2, 4),
    ]
    assert ("单词：to，数量:2",) in spark.read.text(
        str(tmp_path / "output/lines")
    ).select("value").collect()


def test_each_run_overwrites_parquet_result_table(spark, tmp_path, folders):
    command = [
        "stream",
        "session-pieces",
        f"--car-readings={tmp_path}/in",
        *folders,
        f"--answer={tmp_path}/answer",
    ]
    for times, sessions in (([0, 8], [(0, 0), (8000, 8000)]), ([4], [(0, 8000)])):
        write_rows(
            tmp_path / f"in/{len(times)}.parquet",
            CAR_READINGS,
            [(n, 0, 7, 1, 0.0, 1000 * n) for n in times],
        )
        main([*command, "--gap=5"])
        result_df = spark.read.parquet(f"{tmp_path}/answer")
        assert (
            sorted(result_df.select("first_ts_ms", "last_ts_ms").collect()) == sessions
        )


def test_area_visits_respects_max_gap_option(spark, odd_tables, tmp_path):
    input_args = [
        f"--fixes={odd_tables}/car_positions.parquet",
        f"--areas={odd_tables}/geo_areas.parquet",
    ]
    main(
        ["batch", "area-visits", *input_args, "--output", str(tmp_path), "--max-gap=0"]
    )
    assert spark.read.parquet(str(tmp_path)).select(
        "dwell_seconds"
    ).distinct().collect() == [(0,)]


def test_long_running_job_ingests_new_files_and_stops_on_sigint(
    spark, tmp_path, folders
):
    (tmp_path / "in").mkdir()

    def write_file_then_send_sigint() -> None:
        while not spark.streams.active:
            time.sleep(0.1)
        # The second line is deliberately malformed.
        (tmp_path / "unit.txt").write_text("7,50,1.5,1000\n7;50\n")
        (tmp_path / "unit.txt").rename(tmp_path / "in/unit.txt")
        deadline = time.monotonic() + 120
        while (
            not (tmp_path / "checkpoint/commits/0").exists()
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        os.kill(os.getpid(), signal.SIGINT)

    threading.Thread(target=write_file_then_send_sigint, daemon=True).start()
    main(
        [
            "stream",
            "ingest-files",
            "--telemetry-files",
            str(tmp_path / "in"),
            *folders,
            "--every",
            "0.2",
        ]
    )
    assert spark.streams.active == []
    assert read_output(spark, str(tmp_path / "output/rows")).select(
        "car_id", "distance"
    ).collect() == [(7, 1.5)]
    (rejected,) = read_output(spark, str(tmp_path / "output/quarantine")).collect()
    assert rejected.file.endswith("unit.txt") and rejected[1:] == (
        "7;50",
        "field_count",
    )


def test_deliver_job_uses_processor_option(spark, tmp_path, folders):
    write_rows(tmp_path / "in/1.parquet", OUTBOX, [(1, 0, "text")])
    command = [
        "stream",
        "deliver",
        "--outbox",
        str(tmp_path / "in"),
        *folders,
        "--workers",
        "2",
        "--processor",
    ]
    with pytest.raises(Exception, match="TypeError"):
        main([*command, "math:sqrt"])
    main([*command, "json:dumps"])
    assert (tmp_path / "checkpoint/commits/0").exists()


def test_job_terminates_when_no_timers_are_pending(spark, tmp_path, folders):
    write_rows(tmp_path / "in/1.parquet", VIP_ORDERS, [(1, 0, None, "lamp", 30, None)])
    main(
        [
            "stream",
            "delayed-totals",
            "--vip-orders",
            str(tmp_path / "in"),
            *folders,
            "--delay",
            "0.1",
        ]
    )
    assert read_output(spark, str(tmp_path / "output/rows")).collect() == [
        ("lamp", 1, 30)
    ]


def test_product_store_supports_special_characters_in_path(spark, tmp_path):
    write_rows(
        tmp_path / "in/1.parquet", REGULAR_ORDERS, [(1, 0, None, "lamp", 30, None)]
    )
    output, checkpoint = str(tmp_path / "100% #1 shop"), str(tmp_path / "checkpoint")
    main(
        [
            "stream",
            "product-store",
            f"--regular-orders={tmp_path}/in",
            "--output",
            output,
            "--checkpoint",
            checkpoint,
        ]
    )
    assert len(list(Path(output).rglob("*.json"))) == 1
    assert (
        product_store(StreamJob(spark, output, checkpoint)).get("lamp")["total_price"]
        == 30
    )


def test_count_csv_words_appends_and_quarantines_malformed_lines(spark, tmp_path):
    # The last line is deliberately malformed.
    (tmp_path / "words.csv").write_text('Hello\n"Hello"\nhello\n\n"unclosed')
    command = [
        "batch",
        "count-csv-words",
        "--input",
        str(tmp_path / "words.csv"),
        "--output",
        str(tmp_path / "out"),
    ]
    with scratch_database(spark):
        main(command)
        main(command)
        assert (
            sorted(spark.table("word_counts").collect())
            == [("Hello", 2)] * 2 + [("hello", 1)] * 2
        )
        other_output_command = [*command[:-1], str(tmp_path / "other output")]
        with pytest.raises(ValueError, match="choose another name"):
            main(other_output_command)
        for _ in range(2):
            main([*other_output_command, "--table", "other_counts"])
        assert (
            spark.table("other_counts").count()
            == spark.table("word_counts").count()
            == 4
        )
    assert (
        spark.read.text(str(tmp_path / "out/malformed")).collect()
        == [('"unclosed',)] * 2
    )


@pytest.mark.parametrize("job, report", [("archive-trips", "parquet_sink")])
def test_batch_job_writes_output_table(spark, odd_tables, tmp_path, job, report):
    main(["batch", job, "--tables", odd_tables, "--output", str(tmp_path)])
    assert read_output(spark, str(tmp_path)).count() == len(
        run_sql(load_expected_sql()[report], odd_tables)
    )
