"""Anomaly scoring of driving windows against each car's historical baseline."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    percentile_approx,
    sqrt,
    stddev_pop,
)

from milepost.functions.clock import millis
from milepost.functions.columns import all_not_null, floor_to
from milepost.operators.windows import group_by_window
from milepost.plans.telemetry.ingest import has_valid_speed
from milepost.sources.feeds import CAR_READINGS
from milepost.storage import materialize

FEATURES = ("mean_speed", "speed_spread")
FEATURE_WINDOW = timedelta(minutes=1)

# Each car's baseline uses the fleet's as a prior, weighted as this many of the car's own windows.
FLEET_WEIGHT = 10
# Standard deviation floor in km/h. Prevents unbounded scores for a car with zero variance.
MIN_DEVIATION = 1.0


def compute_window_features(readings: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of valid speeds per car and event-time `FEATURE_WINDOW`."""
    aggregates = {
        "readings": count("*"),
        "mean_speed": avg("speed"),
        "speed_spread": stddev_pop("speed"),
    }
    valid_readings = readings.filter(all_not_null("car_id") & has_valid_speed())
    windows = group_by_window(
        valid_readings, ["car_id"], "ts_ms", aggregates, size=FEATURE_WINDOW
    )
    return windows.select(
        "car_id", col("window_start").alias("stretch_start_ms"), *aggregates
    )


def score_anomalies(baseline_windows: DataFrame, new_windows: DataFrame) -> DataFrame:
    """Add a `score` to each of `new_windows`: its distance, in standard deviations, from its car's baseline.

    A car with little or no history is compared mostly with the fleet. Scores are about 1 for normal
    driving, and null only if `baseline_windows` is empty.
    """
    moments = {
        f"{name}_{power}": F.pow(name, power) for name in FEATURES for power in (1, 2)
    }
    fleet_moments = baseline_windows.agg(
        *(avg(value).alias(name) for name, value in moments.items())
    ).first()
    car_stats = baseline_windows.groupBy("car_id").agg(
        count("*").alias("known_stretches"),
        *(F.sum(value).alias(name) for name, value in moments.items()),
    )

    squared_distance = lit(0.0)
    weight = col("known_stretches") + FLEET_WEIGHT
    for name in FEATURES:
        mean, mean_square = (
            (col(moment) + lit(fleet_moments[moment]) * FLEET_WEIGHT) / weight
            for moment in (f"{name}_1", f"{name}_2")
        )
        variance = greatest(mean_square - mean * mean, lit(MIN_DEVIATION**2))
        squared_distance += F.pow(col(name) - mean, 2) / variance
    joined = new_windows.join(car_stats, "car_id", "left").fillna(
        0, ["known_stretches", *moments]
    )
    return joined.select(
        *new_windows.columns,
        "known_stretches",
        sqrt(squared_distance / len(FEATURES)).alias("score"),
    )


def driving_anomaly_scores(
    spark: SparkSession, data_dir: str, cutoff_ms: int | None = None
) -> DataFrame:
    """Fit each car's speed baseline on the windows starting before `cutoff_ms`, and score the remaining windows.

    The cutoff defaults to the hour boundary that leaves about a quarter of all windows to be scored.
    """
    window_features = materialize(
        compute_window_features(CAR_READINGS.read(spark, data_dir))
    )
    if cutoff_ms is None:
        hour_start_ms = floor_to("stretch_start_ms", millis(timedelta(hours=1)))
        cutoff_ms = window_features.agg(percentile_approx(hour_start_ms, 0.75)).first()[
            0
        ]
    is_baseline = col("stretch_start_ms") < cutoff_ms
    return score_anomalies(
        window_features.filter(is_baseline), window_features.filter(~is_baseline)
    )
