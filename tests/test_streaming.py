"""Tests for streaming job behaviour beyond final results: output timing, failure handling and restarts."""

from bisect import bisect_left
from collections import Counter
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from milepost.functions.columns import count_below
from milepost.operators.intervals import join_within
from milepost.plans import get_reports
from milepost.plans.orders import discounts, hourly, running, wall_clock
from milepost.plans.positions import tracks
from milepost.plans.positions.speeds import (
    AUDIT_TABLE,
    start_bounded_speed_join,
    start_speed_join,
)
from milepost.plans.telemetry import completeness, ingest, speeds, windows
from milepost.plans.trips import places
from milepost.plans.words import streams
from milepost.session import default_settings
from milepost.sinks.tables import read_output
from milepost.sources.feeds import (
    CAR_MARKS,
    CAR_POSITIONS,
    CAR_READINGS,
    REGULAR_ORDERS,
    TEXT_LINES,
    TRIPS,
    VIP_ORDERS,
    Feed,
)
from milepost.streaming.job import LINES, StreamJob
from milepost.streaming.replay import replay
from milepost.streaming.timers import stop_when_drained
from tests.comparison import assert_same_rows, load_expected_sql, run_sql
from tests.event_log import count_input_rows, count_shuffled_rows
from tests.odd_tables import EPOCH, write_rows

MINUTE_MS = 60_000


def at(minutes: float) -> datetime:
    return EPOCH + timedelta(minutes=minutes)


class StreamJobHarness:
    """Runs a streaming job on test input files, one micro-batch at a time."""

    def __init__(self, spark, base_dir: Path, start, *feeds: Feed):
        self.job = StreamJob(
            spark, str(base_dir / "output"), str(base_dir / "checkpoint")
        )
        self._folder = base_dir
        self._start = start
        self._feeds = feeds
        self._batches = 0

    def land(self, *rows_per_feed: list[tuple]):
        """Write one input file per feed and start the streaming query."""
        self._batches += 1
        for feed, rows in zip(self._feeds, rows_per_feed, strict=True):
            write_rows(
                self._folder / feed.name / f"{self._batches}.parquet", feed, rows
            )
        input_streams = (
            feed.watch(self.job.spark, str(self._folder / feed.name))
            for feed in self._feeds
        )
        self.query = self._start(self.job, *input_streams)
        return self.query

    def run(self, *rows_per_feed: list[tuple]) -> list[tuple]:
        """Process one micro-batch and return the sorted rows of the output table."""
        self.land(*rows_per_feed).awaitTermination()
        return sorted(self.job.result().collect())


@pytest.fixture
def landing(spark, tmp_path):
    return partial(StreamJobHarness, spark, tmp_path)


@pytest.mark.parametrize(
    "name", ["event_time_watermark", "multi_input_window", "stream_reorder"]
)
def test_one_batch_per_delivery(spark, odd_tables, name):
    assert_same_rows(
        get_reports()[name](spark, odd_tables),
        run_sql(load_expected_sql()[name], odd_tables),
    )


def test_restart_without_new_input_leaves_output_unchanged(landing):
    harness = landing(tracks.start_archive, CAR_POSITIONS)
    initial_rows = harness.run(
        [(1, 0, 7, None, None, None), (2, 0, 7, None, None, None)]
    )
    assert harness.run([]) == initial_rows == [(1, 7, None, 1), (2, 7, None, 2)]
    assert harness.run([(3, 0, 7, None, None, None)])[-1] == (3, 7, None, 3)


def test_new_checkpoint_rejects_existing_output(spark, landing, tmp_path):
    harness = landing(tracks.start_archive, CAR_POSITIONS)
    harness.run([(1, 0, 7, None, None, None)])
    harness.job = StreamJob(
        spark, harness.job.output.uri, str(tmp_path / "another checkpoint")
    )
    with pytest.raises(ValueError, match="already holds output"):
        harness.run([])


def test_background_write_failure_fails_batch(landing):
    def start(job, positions_df):
        return job.each_batch(
            positions_df, lambda batch: batch.meanwhile(lambda: 1 / 0)
        )

    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        landing(start, CAR_POSITIONS).run([])


def test_each_order_is_written_as_one_labelled_line(spark, landing):
    harness = landing(discounts.start_discounts, REGULAR_ORDERS, VIP_ORDERS)
    harness.run(
        [(1, 0, None, "two\nlines", 100, None)], [(1, 0, None, "lamp", 30, "小红")]
    )
    assert {
        row.value for row in spark.read.text((harness.job.output / LINES).uri).collect()
    } == {
        "产品名称：two lines，应付：100，实付：80.0, 客户：null",
        "产品名称：lamp，应付：30，实付：16.799999999999997, 客户：小红",
    }


def test_hourly_window_closes_once_after_slower_feed_watermark_passes(landing):
    def make_order(delivery: int, minutes: int) -> tuple:
        return minutes, delivery, at(minutes), "lamp", 10, None

    harness = landing(hourly.start_closed_hours, REGULAR_ORDERS, VIP_ORDERS)
    assert harness.run([make_order(0, 5), make_order(0, 500)], []) == []
    assert harness.run([make_order(1, 6)], [make_order(1, 69)]) == []
    assert harness.run([], [make_order(2, 70), make_order(2, 7)]) == [
        (EPOCH, 2, 2, 1, 30)
    ]
    assert harness.run([make_order(3, 8)], []) == [(EPOCH, 2, 2, 1, 30)]


def test_silence_alert_fires_without_new_readings_from_inactive_car(landing):
    def make_reading(delivery: int, car_id: int, time_ms: int) -> tuple:
        return time_ms, delivery, car_id, None, None, time_ms

    harness = landing(completeness.start_silence_alerts, CAR_READINGS)
    assert (
        harness.run(
            [
                make_reading(0, 1, 0),
                make_reading(0, 2, 0),
                make_reading(0, 3, 5 * MINUTE_MS),
            ]
        )
        == []
    )
    assert harness.run(
        [make_reading(1, 2, 5 * MINUTE_MS), make_reading(1, 3, 5 * MINUTE_MS + 1)]
    ) == [(1, 0, 5 * MINUTE_MS)]


def test_rejects_delivery_split_across_batches(landing):
    harness = landing(tracks.start_late_routing, CAR_POSITIONS)
    harness.run([(1, 0, 7, at(100), None, None)])
    with pytest.raises(StreamingQueryException, match="delivery 0 came in parts"):
        harness.run([(2, 0, 7, at(5), None, None)])
    assert harness.job.result(tracks.SIDE_OUTPUT).isEmpty()


@pytest.mark.parametrize(
    "start", [speeds.start_running_smoothing, ingest.start_resend_removal]
)
def test_rejects_out_of_order_arrival_sequence(landing, start):
    harness = landing(start, CAR_READINGS)
    initial_rows = harness.run([(5, 0, 7, 10, None, None)])
    with pytest.raises(StreamingQueryException, match="goes back from 5 to 4"):
        harness.run([(4, 1, 7, 20, None, None), (6, 1, 7, 30, None, None)])
    assert harness.job.result().collect() == initial_rows


def test_single_batch_supports_many_deliveries(landing):
    readings = [
        (2 * n + late, n, 7, None, None, 10 * n - 15 * late)
        for n in range(1200)
        for late in (0, 1)
    ]
    watermark_log = landing(completeness.start_watermark_log, CAR_READINGS).run(
        readings
    )
    assert watermark_log == [(n, 2, 0, 10 * n - 1, min(n, 1)) for n in range(1200)]


def test_word_counts_and_top_prices_are_written_as_labelled_lines(spark, tmp_path):
    def run_and_read_lines(start, feed, rows) -> list[str]:
        harness = StreamJobHarness(spark, tmp_path / feed.name, start, feed)
        harness.run(rows)
        return sorted(
            row.value
            for row in spark.read.text((harness.job.output / LINES).uri).collect()
        )

    count_lines = run_and_read_lines(
        streams.start_running_word_count, TEXT_LINES, [(1, 0, None, "To be, to")]
    )
    assert count_lines == ["单词：be，数量:1", "单词：to，数量:1", "单词：to，数量:2"]
    orders = [
        (1, 0, None, "lamp", 30, "Ann"),
        (2, 0, None, "lamp", 30, "Bo"),
        (3, 0, None, "lamp", 40, None),
    ]
    expected_lines = ["产品名称：lamp，购买价格：30，倒霉蛋：Ann"] * 2 + [
        "产品名称：lamp，购买价格：40，倒霉蛋：null"
    ]
    assert (
        run_and_read_lines(running.start_top_prices, REGULAR_ORDERS, orders)
        == expected_lines
    )


def test_closed_session_is_emitted_once_and_evicted_from_state(spark, landing):
    def make_readings(delivery: int, car_id: int, *seconds: int) -> list[tuple]:
        return [
            (second, delivery, car_id, second, None, 1000 * second)
            for second in seconds
        ]

    harness = landing(windows.start_finished_sessions, CAR_READINGS)
    assert harness.run(make_readings(0, 7, 0, 120) + make_readings(0, 8, 659)) == []
    merged_sessions = [(7, 0, 120_000, 3, 120, 1)]
    assert (
        harness.run(make_readings(1, 7, 59, 60) + make_readings(1, 8, 780))
        == merged_sessions
    )
    open_sessions_df = read_output(
        spark, (harness.job.checkpoint / "tables" / "open").uri
    )
    assert [row.car_id for row in open_sessions_df.collect()] == [8, 8]


def test_bounded_join_drops_late_rows_and_evicts_expired_state(spark, landing):
    def make_position(delivery: int, minute: int) -> tuple:
        return minute, delivery, 7, at(minute), None, None

    def make_reading(delivery: int, minute: int) -> tuple:
        return minute, delivery, 7, None, None, minute * MINUTE_MS - 1000

    harness = landing(start_bounded_speed_join, CAR_POSITIONS, CAR_READINGS)
    assert (
        harness.run(
            [make_position(0, 1), make_position(0, 2), make_position(0, 90)], []
        )
        == []
    )
    harness.run([], [make_reading(1, 1), make_reading(1, 50)])
    joined_rows = harness.run(
        [make_position(2, 200)],
        [make_reading(2, 2), make_reading(2, 90), make_reading(2, 200)],
    )
    assert [(row.fix_seq, row.joined_by) for row in joined_rows] == [
        (1, 1),
        (90, 2),
        (200, 2),
    ]
    assert sorted(harness.job.result(AUDIT_TABLE).collect()) == [
        (0, 0, 3),
        (1, 0, 2),
        (2, 1, 2),
    ]
    assert (
        read_output(spark, (harness.job.checkpoint / "tables" / "held").uri).count()
        == 2
    )


@pytest.mark.parametrize(
    "marks", [[], [3], [-1, 4, 4, 9], list(range(32)), list(range(33))]
)
def test_unrolled_lookup_counts_watermarks_below_timestamp(spark, marks):
    times_df = spark.range(-3, 36).selectExpr("nullif(id, -3) AS time")
    counts = dict(
        times_df.select("time", count_below(marks, "time", unrolled=True)).collect()
    )
    assert counts == {None: None} | {
        time: bisect_left(marks, time) for time in range(-2, 36)
    }


def make_matching_rows(
    delivery: int, minutes: range
) -> tuple[list[tuple], list[tuple]]:
    """Build a position and a matching reading for each given minute."""
    positions = [(minute, delivery, 7, at(minute), None, None) for minute in minutes]
    return positions, [
        (minute, delivery, 7, None, None, minute * MINUTE_MS) for minute in minutes
    ]


def test_join_starts_after_state_write_materializes_cache(landing, monkeypatch):
    harness = landing(start_speed_join, CAR_POSITIONS, CAR_READINGS)
    state_written = []

    def join_within_spy(*args, **kwargs):
        state_written.append(
            (harness.job.checkpoint / "tables" / "held" / "micro_batch=0").exists()
        )
        return join_within(*args, **kwargs)

    monkeypatch.setattr("milepost.plans.positions.speeds.join_within", join_within_spy)
    positions, readings = make_matching_rows(0, range(2))
    invalid_positions = [(2, 0, None, at(0), None, None), (3, 0, 7, None, None, None)]
    assert [
        row.fix_seq for row in harness.run(positions * 2 + invalid_positions, readings)
    ] == [0, 0, 1, 1]
    assert state_written == [True]
    assert len(harness.run([], [])) == 4


def test_bounded_join_reads_batch_once(spark, tmp_path, landing):
    harness = landing(start_bounded_speed_join, CAR_POSITIONS, CAR_READINGS)
    rows = make_matching_rows(0, range(1000))
    assert (
        2000
        <= count_input_rows(
            lambda: harness.land(*rows).awaitTermination(), spark, tmp_path / "log"
        )
        < 2100
    )


@pytest.mark.parametrize("start", [start_speed_join, start_bounded_speed_join])
def test_resumed_join_shuffles_new_readings_once_and_emits_no_duplicates(
    spark, tmp_path, landing, start
):
    harness, (positions, readings) = landing(
        start, CAR_POSITIONS, CAR_READINGS
    ), make_matching_rows(0, range(2))
    harness.land(positions, readings[:1]).awaitTermination()
    positions, readings = make_matching_rows(1, range(1, 3))
    readings += [(ms, 1, 8, None, None, ms) for ms in range(1000, 2000)]
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_count = count_shuffled_rows(
            lambda: harness.land(positions[1:], readings).awaitTermination(),
            spark,
            tmp_path / "log",
        )
    assert sorted(harness.job.result().select("fix_seq", "reading_seq").collect()) == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]
    assert shuffled_count < 1200


def test_bounded_join_ignores_nulls_keeps_duplicates_and_handles_empty_batch(landing):
    harness, (positions, readings) = landing(
        start_bounded_speed_join, CAR_POSITIONS, CAR_READINGS
    ), make_matching_rows(0, range(1))
    invalid_positions = [(1, 0, None, at(900), None, None), (2, 0, 7, None, None, None)]
    invalid_readings = [
        (1, 0, None, None, None, 900 * MINUTE_MS),
        (2, 0, 7, None, None, None),
    ]
    expected = [(0, 0, 7, at(0), None, None, None, 0)] * 2
    assert (
        harness.run(positions * 2 + invalid_positions, readings + invalid_readings)
        == expected
    )
    assert harness.run([], []) == expected
    assert harness.job.result(AUDIT_TABLE).collect() == [(0, 0, 3)]


@pytest.mark.parametrize(
    "start, feeds",
    [
        (start_speed_join, [CAR_POSITIONS, CAR_READINGS]),
        (windows.start_moving_mean_speeds, [CAR_READINGS]),
        (tracks.start_fence_watch, [CAR_POSITIONS]),
        (places.start_popular_places, [TRIPS]),
    ],
)
def test_small_batch_scans_only_adjacent_periods_of_history(
    spark, tmp_path, landing, start, feeds
):
    def make_rows(feed: Feed, seqs: range, offset: int) -> list[tuple]:
        make_values = {
            CAR_POSITIONS: lambda minute: (at(minute), -74.0, 40.75),
            CAR_READINGS: lambda minute: (50, 0.0, minute * MINUTE_MS),
            TRIPS: lambda minute: (
                at(3 * minute),
                at(3 * minute),
                -74.0,
                40.75,
                -74.0,
                40.75,
            ),
        }[feed]
        return [(seq, 0, seq % 20, *make_values(seq - offset)) for seq in seqs]

    harness = landing(start, *feeds)
    history_size = 60_000
    harness.land(
        *(make_rows(feed, range(history_size), 0) for feed in feeds)
    ).awaitTermination()
    small_batch = [
        make_rows(feed, range(history_size, history_size + 10), history_size // 2)
        for feed in feeds
    ]
    assert (
        10
        < count_input_rows(
            lambda: harness.land(*small_batch).awaitTermination(),
            spark,
            tmp_path / "log",
        )
        < history_size / 5
    )


def test_mark_flush_includes_readings_delivered_after_mark(landing):
    harness = landing(completeness.start_mark_flushes, CAR_READINGS, CAR_MARKS)
    assert harness.run([], [(50, 0, 3, 7, 1000), (51, 0, 9, 7, 1000)]) == []
    assert harness.run([(1, 0, 7, 20, None, 900)], []) == [(50, 7, 1, 900, 900, 20)]
    later_readings = [
        (2, 0, 7, 30, None, 1001),
        (3, 0, 7, 10, None, 800),
        (4, 0, 7, 40, None, 700),
    ]
    assert harness.run(later_readings, []) == [
        (50, 7, 2, 800, 900, 20),
        (51, 7, 1, 700, 700, 40),
    ]


def test_late_position_updates_geofence_crossing(landing):
    inside, outside = (-74.0, 40.75), (-75.0, 40.75)
    harness = landing(tracks.start_fence_watch, CAR_POSITIONS)
    harness.run([(1, 0, 7, at(0), *inside), (2, 0, 7, at(900), *outside)])
    assert tracks.read_crossings(harness.job).collect() == [(2, 7, at(900), "leave", 1)]
    harness.run([(3, 0, 7, at(400), *outside)])
    assert tracks.read_crossings(harness.job).collect() == [(3, 7, at(400), "leave", 1)]


def test_watermark_closes_windows_and_evicts_state(landing):
    def make_readings(*minutes: int) -> list[tuple]:
        return [(minute, 0, 7, 50, None, minute * MINUTE_MS) for minute in minutes]

    harness = landing(
        partial(windows.start_speed_statistics, lateness=timedelta(minutes=5)),
        CAR_READINGS,
    )
    harness.run(make_readings(1, 18, 20))
    counts = {
        row.window_start_ms // MINUTE_MS: row.readings
        for row in harness.run(make_readings(1, 18))
    }
    assert counts == {1: 1, 18: 2, 20: 1}
    assert harness.query.lastProgress.stateOperators[0].numRowsTotal == 2


@pytest.mark.parametrize(
    "name, start, feeds",
    [
        (
            "discount_revenue_windows",
            hourly.start_hourly_revenue,
            [REGULAR_ORDERS, VIP_ORDERS],
        ),
        ("stream_as_table", hourly.start_hourly_mean_prices, [VIP_ORDERS]),
        ("sliding_speed_windows", windows.start_sliding_top_speeds, [CAR_READINGS]),
        ("stream_join", start_speed_join, [CAR_POSITIONS, CAR_READINGS]),
    ],
)
def test_watermark_does_not_change_results_without_late_rows(
    spark, small_tables, name, start, feeds
):
    job = replay(
        spark, small_tables, feeds, partial(start, lateness=timedelta(minutes=1))
    )
    assert_same_rows(job.result(), run_sql(load_expected_sql()[name], small_tables))


@pytest.mark.parametrize("lateness", [None, timedelta(minutes=1)])
def test_join_buffers_faster_stream_until_slower_stream_catches_up(landing, lateness):
    midnight = 24 * 60
    harness = landing(
        partial(start_speed_join, lateness=lateness), CAR_POSITIONS, CAR_READINGS
    )
    assert (
        harness.run(
            [(1, 0, 7, at(midnight), None, None), (2, 0, 7, at(9000), None, None)], []
        )
        == []
    )
    readings = [
        (-ms, 0, 7, None, None, midnight * MINUTE_MS + ms)
        for ms in (-2001, -2000, 0, 1)
    ]
    assert [row.reading_seq for row in harness.run([], readings)] == [0, 2000]
    if lateness is not None:
        # After both watermarks advance, state holds only the latest reading and two entries for the latest position.
        harness.run(
            [(3, 0, 7, at(9999), None, None)], [(9, 0, 8, None, None, 9999 * MINUTE_MS)]
        )
        assert harness.query.lastProgress.stateOperators[0].numRowsTotal == 3


def test_orders_get_processing_time_timestamp(spark, odd_tables):
    start_time = datetime.now(UTC).replace(tzinfo=None)
    result_df = wall_clock.processing_time(spark, odd_tables)
    end_time = datetime.now(UTC).replace(tzinfo=None)
    assert all(
        start_time <= row.processed_at <= end_time for row in result_df.collect()
    )
    expected = (
        VIP_ORDERS.read(spark, odd_tables)
        .select("seq", "ts", "product_name", "price")
        .toArrow()
    )
    assert_same_rows(result_df.drop("processed_at"), expected)


def test_each_order_is_flushed_exactly_once(spark, odd_tables):
    totals_df = wall_clock.processing_time_timers(spark, odd_tables)
    assert totals_df.filter(~col("flushes").between(1, col("orders"))).isEmpty()
    assert_same_rows(
        totals_df.drop("flushes"),
        run_sql(load_expected_sql()["vip_product_totals"], odd_tables),
    )


def test_pending_orders_are_flushed_and_cleared_when_timer_fires(landing):
    delay = timedelta(seconds=3)
    harness = landing(partial(wall_clock.start_delayed_totals, delay=delay), VIP_ORDERS)
    for price in (10, 20):
        start_time = datetime.now()
        stop_when_drained(
            harness.land(
                [
                    (price, 0, None, "lamp", price, None),
                    (price + 1, 0, None, "lamp", 1, None),
                ]
            )
        )
        assert datetime.now() - start_time >= delay
    assert Counter(harness.job.result().collect()) == {
        ("lamp", 2, 11): 1,
        ("lamp", 2, 21): 1,
    }
