"""Test that approximate aggregates stay within their error bounds and models beat baselines on holdout data."""

import math
from collections import Counter
from datetime import datetime, timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from milepost.operators.clusters import k_means
from milepost.plans.orders.hourly import approx_hourly_customers
from milepost.plans.telemetry.anomalies import (
    driving_anomaly_scores,
    compute_window_features,
)
from milepost.plans.trips import models
from milepost.plans.trips.geometry import QUANTILES, approx_trip_length_quantiles
from milepost.plans.words.streams import approx_frequent_words, start_frequent_words
from milepost.sinks.tables import read_output
from milepost.sources.feeds import CAR_POSITIONS, CAR_READINGS, TEXT_LINES, TRIPS
from milepost.streaming.replay import replay
from tests.comparison import assert_same_rows, load_expected_sql, run_sql
from tests.odd_tables import write_tables

SQL = load_expected_sql()


def query_expected_rows(name: str, tables: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(SQL[name], tables).to_pylist()]


@pytest.fixture(params=["medium_tables", "odd_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_hourly_customers(spark, tables):
    exact = sorted(query_expected_rows("exact_hourly_customers", tables))
    estimated = sorted(approx_hourly_customers(spark, tables, batches=2).collect())
    for row, (hour, orders, customers) in zip(estimated, exact, strict=True):
        assert row == (hour, orders, pytest.approx(customers, rel=0.03))


def test_approx_trip_length_quantiles(spark, tables):
    exact = sorted(query_expected_rows("trip_lengths_by_hour", tables))
    estimated = sorted(approx_trip_length_quantiles(spark, tables).collect())
    for row, (hour, lengths) in zip(estimated, exact, strict=True):
        assert row[:2] == (hour, len(lengths))
        for name, quantile in QUANTILES.items():
            lower_bound = lengths[
                max(math.floor((quantile - 0.005) * len(lengths)), 1) - 1
            ]
            upper_bound = lengths[
                min(math.ceil((quantile + 0.005) * len(lengths)) + 1, len(lengths)) - 1
            ]
            assert lower_bound - 1e-9 <= row[name] <= upper_bound + 1e-9


def test_approx_frequent_words(spark, tables):
    exact = Counter(
        {
            word: count
            for word, count, _ in query_expected_rows("word_count_upsert", tables)
        }
    )
    total = exact.total()
    estimated = approx_frequent_words(spark, tables, batches=4).collect()
    assert {row.word for row in estimated} >= {
        word for word, count in exact.items() if count >= 0.001 * total
    }
    for row in estimated:
        assert row.total_words == total
        assert (
            0.00075 * total
            <= exact[row.word]
            <= row.approx_count
            <= exact[row.word] + 0.00025 * total
        )


def test_frequent_words_state_does_not_grow_with_vocabulary(spark, tmp_path):
    lines = [(seq, 0, None, f"common rare{seq} rarer{seq}") for seq in range(5000)]
    start_query = partial(start_frequent_words, share=0.1, error=0.01)
    job = replay(
        spark,
        write_tables(tmp_path, {TEXT_LINES: lines}),
        [TEXT_LINES],
        start_query,
        batches=3,
    )
    assert job.result().collect() == [("common", 5000, 15_000)]
    assert read_output(spark, (job.checkpoint / "tables" / "counts").uri).count() == 1


def test_duration_model_halves_median_baseline_error(spark, medium_tables):
    durations = run_sql(SQL["plausible_durations"], medium_tables)
    is_held_out = durations["is_held_out"].to_numpy()
    result = models.trip_duration_model(spark, medium_tables).toArrow()
    assert_same_rows(
        result.select([0, 1]), durations.select([0, 1]).filter(is_held_out)
    )

    train_median = np.median(durations["actual_seconds"].filter(~is_held_out))
    actual = result["actual_seconds"].to_numpy()
    predicted = result["predicted_seconds"].to_numpy()
    assert predicted.min() > 0
    assert abs(actual - predicted).mean() <= 0.5 * abs(actual - train_median).mean()


@pytest.mark.parametrize("training_trips", [0, 1, 3])
@pytest.mark.parametrize("seconds", [1, 300])
def test_duration_model_handles_empty_or_tiny_training_set(
    spark, tmp_path, training_trips, seconds
):
    def make_trip(trip_id: int, day: int) -> tuple:
        start = datetime(2025, 3, day)
        return (
            trip_id,
            0,
            7,
            start,
            start + timedelta(seconds=seconds),
            -74.0,
            40.7,
            -73.9,
            40.8,
        )

    trips = [
        make_trip(-1, day=6),
        *(make_trip(trip_id, day=5) for trip_id in range(training_trips)),
    ]
    (row,) = models.trip_duration_model(
        spark, write_tables(tmp_path, {TRIPS: trips})
    ).collect()
    assert 0 < row.predicted_seconds < math.inf


def test_demand_forecast_beats_previous_day_baseline(spark, medium_tables):
    starts = query_expected_rows("city_starts", medium_tables)
    counts = Counter(
        (block, time.hour, time.day)
        for _, time, _, _, block in starts
        if time is not None
    )
    forecast = models.demand_forecast(spark, medium_tables).collect()
    blocks = {block for block, _, day in counts if day < 6}
    assert sorted(row[:3] for row in forecast) == sorted(
        (b, h, counts[b, h, 6]) for b in blocks for h in range(24)
    )
    assert min(row.predicted_starts for row in forecast) >= 0
    squared_error = sum(
        (actual - predicted) ** 2 for _, _, actual, predicted in forecast
    )
    assert squared_error <= 0.8 * sum(
        (actual - counts[block, hour, 5]) ** 2 for block, hour, actual, _ in forecast
    )


def test_holdout_trips_do_not_leak_into_training(spark, small_tables, tmp_path):
    is_held_out = col("start_ts").cast("date") >= models.HOLDOUT_START_DATE
    trips_df = TRIPS.read(spark, small_tables)
    extra_holdout_df = trips_df.filter(is_held_out).withColumns(
        {"trip_id": -col("trip_id"), "end_ts": expr("start_ts + INTERVAL 2 HOURS")}
    )
    trips_df.union(extra_holdout_df).write.parquet(str(tmp_path / "trips.parquet"))

    durations_df = models.trip_duration_model(spark, str(tmp_path)).filter(
        "trip_id > 0"
    )
    assert_same_rows(
        durations_df, models.trip_duration_model(spark, small_tables).toArrow()
    )
    demand_df = models.demand_forecast(spark, str(tmp_path)).drop("actual_starts")
    assert_same_rows(
        demand_df,
        models.demand_forecast(spark, small_tables).drop("actual_starts").toArrow(),
    )


def test_trip_start_centroids_match_assigned_points(spark, tables):
    km_per_degree = np.array([83.52, 110.25])
    starts = (
        np.array(
            [
                (lon, lat)
                for _, _, lon, lat, _ in query_expected_rows("city_starts", tables)
            ]
        )
        * km_per_degree
    )
    clusters = sorted(models.trip_start_clusters(spark, tables).collect())
    assert [
        cluster.cluster_no
        for cluster in sorted(clusters, key=lambda cluster: cluster[1:3])
    ] == list(range(12))

    centroids = np.array([cluster[1:3] for cluster in clusters]) * km_per_degree
    squared_distances = ((starts[:, None] - centroids) ** 2).sum(axis=2)
    for cluster, centroid in zip(clusters, centroids):
        in_cluster = squared_distances.argmin(axis=1) == cluster.cluster_no
        assert cluster.starts == in_cluster.sum()
        assert cluster.squared_km == pytest.approx(
            squared_distances[in_cluster, cluster.cluster_no].sum(), abs=1e-9
        )
        assert math.dist(centroid, starts[in_cluster].mean(axis=0)) <= 0.1
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.12 * ((starts - starts.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("distinct, clusters", [(1, 1), (3, 3), (6, 4)])
def test_k_means_separates_points_closer_than_tolerance(spark, distinct, clusters):
    points_df = spark.range(10 * distinct).selectExpr(
        f"0.1D + id % {distinct} * 0.001D AS x", "0.1D AS y"
    )
    result = k_means(points_df, 4, tolerance=1.0).collect()
    assert len(result) == clusters
    assert sum(cluster.points for cluster in result) == 10 * distinct


def test_anomaly_scores_use_per_car_baseline(spark, tmp_path):
    cutoff_ms = 20_000 * 86_400_000

    def make_rows(car: int, minute: int, speed: int) -> list[tuple]:
        return [
            (0, 0, car, speed + jitter, None, cutoff_ms + 60_000 * minute + jitter)
            for jitter in (0, 5)
        ]

    baseline = {1: 20, 2: 80}
    history = [
        row
        for car in baseline
        for lag in range(1, 400)
        for row in make_rows(car, -lag, baseline[car] + lag % 7)
    ]
    new = [
        *make_rows(1, 0, 23),
        *make_rows(1, 1, 83),
        *make_rows(2, 0, 83),
        *make_rows(3, 0, 50),
        *make_rows(1, 2, 255),
    ]
    scored = driving_anomaly_scores(
        spark, write_tables(tmp_path, {CAR_READINGS: history + new}), cutoff_ms
    ).collect()
    scores = {(row.car_id, row.mean_speed): row.score for row in scored}
    assert scores.pop((1, 85.5)) > 5
    assert scores.keys() == {(1, 25.5), (2, 85.5), (3, 52.5)}
    assert max(scores.values()) < 1


def test_normal_driving_has_rms_score_near_one_on_latest_quarter_of_data(
    spark, medium_tables
):
    scores = driving_anomaly_scores(spark, medium_tables).toArrow()["score"].to_numpy()
    assert len(scores) == pytest.approx(
        compute_window_features(CAR_READINGS.read(spark, medium_tables)).count() / 4,
        rel=0.2,
    )
    assert np.isfinite(scores).all()
    assert np.sqrt((scores**2).mean()) == pytest.approx(1, abs=0.25)
